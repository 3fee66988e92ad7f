"""Format conversations for fine-tuning using only native Spark expressions.

A conversation consists of the rows that share a ``conv_id``, each with ``turn``, ``role`` and ``text``. Rows are ordered
by turn, nulls last, with ties broken by role and text. A null role or text is treated as empty, rows with a null id form
one conversation, and duplicate rows are kept as repeated turns. Other columns are ignored.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.text import any_of
from tillwatch.llm.documents import text_or_empty
from tillwatch.operators.sequences import Timeline
from tillwatch.session import prepare_session

_BY_INPUT_ORDER = Timeline(("conv_id",), ("unnumbered", "turn", "role", "text"))
_BY_POSITION = Timeline(("conv_id",), ("position",))


@dataclass(frozen=True)
class Role:
    """A state in the turn-order state machine: its allowed next roles, and whether it is an initial or final state."""

    followed_by: tuple[str, ...]
    initial: bool = False
    final: bool = False
    trained: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``turn_start``, role, newline, text, ``turn_end``, newline.

    The loss mask covers the text of ``trained`` roles, plus the end marker if ``train_on_end`` is set. Text is escaped
    by doubling backslashes and inserting one after the first character of every marker and ``reserved`` string. Roles
    are percent-encoded. This prevents any input from injecting a turn and keeps the encoding reversible.
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    train_on_end: bool = False
    roles: Mapping[str, Role] = field(
        default_factory=lambda: {
            "system": Role(("user",), initial=True),
            "user": Role(("assistant",), initial=True),
            "assistant": Role(("user", "tool"), final=True, trained=True),
            "tool": Role(("assistant", "tool")),
        }
    )

    def __post_init__(self):
        for token in self.controls:
            overlaps_itself = any(
                token.endswith(token[:size]) for size in range(1, len(token))
            )
            if (
                len(token) < 2
                or overlaps_itself
                or token[0].isalnum()
                or {"\\", "\n"} & set(token)
            ):
                raise ValueError(f"{token!r} could not be told from the text around it")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.turn_end, *self.reserved)

    def escaped(self, text: Column) -> Column:
        """Escape backslashes and control tokens in the text."""
        backslashes_escaped = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        return F.regexp_replace(
            backslashes_escaped,
            f"(?={'|'.join(map(_escape_regex, self.controls))}).",
            r"$0\\",
        )

    def unescaped(self, text: Column) -> Column:
        """Reverse the escaping applied by :meth:`escaped`."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into the ``role`` and ``text`` of each turn."""
        turns = F.split(formatted, _escape_regex(self.turn_start))

        def parse_turn(turn: Column) -> Column:
            role = F.substring_index(turn, "\n", 1)
            text = F.substring(
                turn,
                F.length(role) + 2,
                F.length(turn) - F.length(role) - len(self.turn_end) - 2,
            )
            return F.struct(
                F.url_decode(role).alias("role"), self.unescaped(text).alias("text")
            )

        return F.transform(F.slice(turns, 2, F.size(turns)), parse_turn)

    def in_state(self, role: Column, **flags: bool) -> Column:
        """Check that the role is defined in the template and matches the given flags."""
        return role.isin(
            [
                name
                for name, state in self.roles.items()
                if flags.items() <= vars(state).items()
            ]
        )

    def allows(self, previous: Column, role: Column) -> Column:
        """Check that the transition from ``previous`` (null for the first turn) to ``role`` is valid."""
        transitions = [
            previous.eqNullSafe(name) & role.isin(list(state.followed_by))
            for name, state in self.roles.items()
        ]
        return any_of(
            [previous.isNull() & self.in_state(role, initial=True), *transitions]
        )


def validate_turns(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Validate turns against the state machine, adding a 1-based ``position`` and a nullable ``problem``.

    ``problem`` is ``unknown_role`` or ``out_of_order``. After an invalid transition, validation resumes from that turn's
    role. Each check therefore depends only on the previous turn, so a very large conversation can be split across tasks.
    """
    role = F.col("role")
    problem = F.when(~template.in_state(role), "unknown_role").when(
        ~template.allows(F.col("state_1"), role), "out_of_order"
    )

    def add_position_and_previous_role(df: DataFrame) -> DataFrame:
        return _BY_POSITION.previous(
            _BY_INPUT_ORDER.running_sums(df, position=F.lit(1)), state=(role, 1)
        )

    prepare_session(turns.sparkSession)
    text_cols = [text_or_empty(name).alias(name) for name in ("role", "text")]
    normalized = turns.select(
        "conv_id", F.isnull("turn").alias("unnumbered"), "turn", *text_cols
    )
    return _BY_INPUT_ORDER.apply(normalized, add_position_and_previous_role).select(
        "conv_id", "position", "role", "text", problem.alias("problem")
    )


def build_chat_segments(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Explode each turn into four rows, each with a ``segment_no``, ``kind``, ``text`` and ``loss`` flag.

    Segments inherit the turn's ``role`` and ``problem``. Invalid turns are formatted the same way as valid ones.
    """
    is_trained = template.in_state(F.col("role"), trained=True)
    parts = {
        "header": (
            F.concat(F.lit(template.turn_start), F.url_encode("role"), F.lit("\n")),
            F.lit(False),
        ),
        "content": (template.escaped(F.col("text")), is_trained),
        "end": (F.lit(template.turn_end), is_trained & F.lit(template.train_on_end)),
        "separator": (F.lit("\n"), F.lit(False)),
    }
    segments = [
        F.struct(F.lit(kind).alias("kind"), text.alias("text"), loss.alias("loss"))
        for kind, (text, loss) in parts.items()
    ]
    segment_no = (F.col("position") - 1) * len(parts) + F.col("part")
    return (
        validate_turns(turns, template)
        .select(
            "conv_id",
            "position",
            "role",
            "problem",
            F.posexplode(F.array(*segments)).alias("part", "segment"),
        )
        .select(
            "conv_id", segment_no.alias("segment_no"), "segment.*", "role", "problem"
        )
    )


def render_chats(
    segments: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return one row per conversation with its ``formatted`` text, ordered ``segments`` and first ``problem``.

    An otherwise valid conversation that does not end in a final state is flagged ``unfinished``. Each row must fit in
    a single task, so store the output of :func:`build_chat_segments` instead if conversations may be too large.
    """
    first_problem = F.min_by(
        "problem", F.when(F.col("problem").isNotNull(), F.col("segment_no"))
    )
    unfinished = F.when(
        ~template.in_state(F.max_by("role", "segment_no"), final=True), "unfinished"
    )
    return (
        segments.groupBy("conv_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("segment_no", "kind", "text", "loss"))
            ).alias("segments"),
            F.coalesce(first_problem, unfinished).alias("problem"),
        )
        .select(
            "conv_id",
            F.array_join("segments.text", "").alias("formatted"),
            "segments",
            "problem",
        )
    )


def _escape_regex(text: str) -> str:
    return rf"\Q{text}\E"
