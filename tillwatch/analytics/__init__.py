"""Audits and analyses that a fraud team runs on top of the feeds and the rule hits."""
