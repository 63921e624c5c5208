"""Rendering conversations as training texts from which a parser recovers every turn exactly.

A turn is rendered as it is, parsed again and compared with its source. Only if the two differ is
its content escaped, more thoroughly at each attempt, until they are identical. So no message can
forge a turn, and ordinary text is left untouched. Everything here is a SQL expression.
"""

import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattide.llm.columns import between, code_points, let, running
from chattide.operators.joins import lookup
from chattide.workspace import materialize

UNESCAPED, CONTROLS_ESCAPED, ALL_ESCAPED = range(3)


def _escape_regex(text: str) -> str:
    return "".join(f"\\x{{{ord(character):x}}}" for character in text)


@dataclass(frozen=True)
class ChatTemplate:
    r"""The grammar `turn = role_open role role_close "\n" text turn_close "\n"`.

    The three marks and the `reserved` strings are control strings, which no role or text may hold.
    One is escaped by a backslash after its first character, as in `<\/s>`. Parsing removes one
    backslash after any character that begins a control string.
    """

    role_open: str = "<|"
    role_close: str = "|>"
    turn_close: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        if any(len(mark) < 2 or "\\" in mark or "\n" in mark for mark in self.controls):
            raise ValueError(
                "A control string has two or more characters, and no \\ or newline."
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings."""
        return self.role_open, self.role_close, self.turn_close, *self.reserved

    @property
    def _initials(self) -> str:
        return _escape_regex("".join(mark[0] for mark in self.controls))

    @property
    def _control(self) -> str:
        return "|".join(map(_escape_regex, self.controls))

    def escape(self, content: Column, level: int) -> Column:
        """Break up the control strings, or at the last level all that could begin one."""
        if level == UNESCAPED:
            return content
        needed = f"(?={self._control}|.\\\\)" if level == CONTROLS_ESCAPED else ""
        return F.regexp_replace(content, f"{needed}[{self._initials}]", "$0\\\\")

    def unescape(self, content: Column) -> Column:
        """Undo `escape`, whatever its level."""
        return F.regexp_replace(content, f"([{self._initials}])\\\\", "$1")

    def header(self, role: Column) -> Column:
        """What stands before the text of a turn."""
        return F.concat(F.lit(self.role_open), role, F.lit(f"{self.role_close}\n"))

    def render(self, role: Column, text: Column) -> Column:
        """One turn, from content that is escaped as far as it needs to be."""
        return F.concat(self.header(role), text, F.lit(f"{self.turn_close}\n"))

    def parse(self, rendered: Column) -> Column:
        """The turns (`role`, `text`) from the start up to the first error. Never backtracks."""
        content = f"((?:[^{self._initials}]++|(?!{self._control}).)*+)"
        opening, middle, closing = map(_escape_regex, self.controls[:3])
        turn = F.lit(f"(?s)\\G{opening}{content}{middle}\n{content}{closing}\n")
        roles, texts = (F.regexp_extract_all(rendered, turn, group) for group in (1, 2))
        return F.zip_with(
            roles,
            texts,
            lambda r, t: _build_turn_struct(self.unescape(r), self.unescape(t)),
        )


def _build_turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_role: str = "assistant",
    turns_per_part: int = 1024,
) -> DataFrame:
    """Per `conv_id` and `part`: the `formatted` text, `loss_spans`, `n_escaped` and `round_trip`.

    A loss span (`start`, `stop`, in code points from 0) covers the text of each turn by
    `loss_role`. `n_escaped` counts the turns that needed escaping, and `round_trip` confirms that
    the whole text parses back to its rows.

    Rows are taken by `turn`, nulls last, and then by role and text. A null role or text is empty,
    a repeated row is a repeated turn, and rows with a null `conv_id` are one conversation.

    A conversation of up to `turns_per_part` rows stays `whole`, as part 0. A longer one is cut at
    the multiples of that turn number, and its parts are assembled in different tasks. Rows with
    the same number share a part, and those without one form the null part.
    """
    role, text = (
        F.make_valid_utf8(F.coalesce(name, F.lit(""))) for name in ("role", "text")
    )
    sources = turns.select(
        "conv_id", "turn", _build_turn_struct(role, text).alias("source")
    )
    written = _escape_turn_minimally(F.col("source"), template)
    rows = _with_parts(sources, turns_per_part).withColumn("written", written)
    in_order = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", "source", "written"))
    )
    gathered = rows.groupBy("conv_id", "part", "whole").agg(in_order.alias("rows"))

    pieces = F.transform(
        "rows.written", lambda turn: template.render(turn.role, turn.text)
    )

    def text_span(row: Column, turn_start: Column) -> Column:
        start = turn_start + F.length(template.header(row.written.role))
        span = F.struct(
            start.alias("start"), (start + F.length(row.written.text)).alias("stop")
        )
        return F.when(row.source.role == loss_role, span)

    turn_starts = running(
        F.transform(pieces, lambda piece: F.length(piece)), operator.add
    )
    return gathered.withColumn("formatted", F.array_join(pieces, "")).select(
        "conv_id",
        "part",
        "whole",
        "formatted",
        F.array_compact(F.zip_with("rows", turn_starts, text_span)).alias("loss_spans"),
        F.size(F.filter("rows", lambda row: row.written != row.source)).alias(
            "n_escaped"
        ),
        (template.parse(F.col("formatted")) == F.col("rows.source")).alias(
            "round_trip"
        ),
    )


def _with_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    # Unlike the bare column, a struct also joins where the id is null.
    keyed = turns.withColumn("conversation", F.struct("conv_id"))
    long = materialize(
        keyed.groupBy("conversation").count().filter(F.col("count") > turns_per_part)
    )
    whole = F.isnull("count")
    part = F.when(whole, 0).otherwise(F.expr(f"turn DIV {turns_per_part}"))
    return lookup(keyed, long, ["conversation"], "left").withColumns(
        {"whole": whole, "part": part}
    )


def _escape_turn_minimally(source: Column, template: ChatTemplate) -> Column:
    """The least escaped form of a turn that survives the round trip. The last one always does."""

    def escaped(level: int) -> Column:
        return _build_turn_struct(
            template.escape(source.role, level), template.escape(source.text, level)
        )

    def if_faithful(turn: Column) -> Column:
        recovered = template.parse(template.render(turn.role, turn.text))
        return F.when(recovered == F.array(source), turn)

    attempts = (if_faithful(escaped(level)) for level in (UNESCAPED, CONTROLS_ESCAPED))
    return F.coalesce(*attempts, escaped(ALL_ESCAPED))


def extract_loss_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """All text under the loss mask, unescaped and with nothing between the spans."""

    def pieces(points: Column) -> Column:
        return F.transform(
            loss_spans,
            lambda span: template.unescape(between(points, span.start, span.stop)),
        )

    return F.array_join(let(code_points(formatted), pieces), "")
