"""Chat formatting with a grammar that reads its own output back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartet.llm.common import whole_text

OPEN, CLOSE = "<turn>", "\n</turn>\n"
MARK = r"</?turn>"


def _escape(text: Column) -> Column:
    """Put one more backslash before every marker, however many it has."""
    return F.regexp_replace(text, rf"(\\*{MARK})", r"\\$1")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"\\(\\*{MARK})", "$1")


def _render(role: Column, text: Column) -> Column:
    name = F.replace(F.replace(_escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
    return F.concat(F.lit(OPEN), name, F.lit("\n"), text, F.lit(CLOSE))


def _parse(turn: Column) -> Column:
    """Read one rendered turn, without its closing marker, into role and text.

    The text is null where a bare marker stands in it: the grammar has no such turn.
    """
    head = F.substring_index(turn, "\n", 1)
    name = F.replace(F.replace(F.substring(head, F.lit(len(OPEN) + 1), F.length(head)),
                               F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))
    body = F.substring(turn, F.length(head) + 2, F.length(turn))
    return F.struct(
        _unescape(name).alias("role"),
        F.when(~body.rlike(rf"(?<!\\){MARK}"), _unescape(body)).alias("text"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Render each conversation as one training text with a loss mask.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  A turn is ``<turn>role``, the text and ``</turn>`` on lines of their
    own.  Every turn is rendered plainly and parsed again; where the parser does not
    recover the source, the text is escaped.  Null roles and texts are empty.  Turns
    are ordered by turn, then role and text, so ties and repeated rows are kept in a
    fixed order.  Returns ``conv_id``, ``formatted`` and ``turns``: for every turn, as
    parsed from ``formatted``, its role, its text and whether the text is under the
    loss mask (assistant turns), and ``identical``: whether the parsed turns equal
    the source.  An empty table gives no rows.

    A conversation is one text, so its turns meet in one task.
    """
    role, text = whole_text(F.col("role")), whole_text(F.col("text"))
    plain = _render(role, text)
    recovered = _parse(F.substring(plain, F.lit(1), F.length(plain) - len(CLOSE)))["text"]
    same = recovered.eqNullSafe(text)
    rendered = turns.select(
        "conv_id", "turn", role.alias("role"), text.alias("text"),
        _render(role, F.when(same, text).otherwise(_escape(text))).alias("rendered"))
    ordered = rendered.groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.struct("turn", "role", "text", "rendered"))).alias("source"))
    joined = ordered.select("conv_id", F.concat_ws("", F.col("source.rendered")).alias("formatted"),
                            F.xxhash64("source.role", "source.text").alias("source_hash"))
    pieces = F.split("formatted", CLOSE, -1)
    parsed = joined.withColumn(
        "turns", F.transform(F.slice(pieces, 1, F.size(pieces) - 1), _parse))
    return parsed.select(
        "conv_id", "formatted",
        F.transform("turns", lambda t: F.struct(
            t["role"].alias("role"), t["text"].alias("text"),
            (t["role"] == "assistant").alias("in_loss"))).alias("turns"),
        (F.xxhash64("turns.role", "turns.text") == F.col("source_hash")).alias("identical"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Sizes and digests of formatted conversations, read from the formatted text."""
    loss = F.concat_ws("", F.transform(F.filter("turns", lambda t: t["in_loss"]),
                                       lambda t: t["text"]))
    everything = F.concat_ws("", F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return formatted.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(everything, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "identical")
