"""Chat formatting with a grammar that reads back exactly what was written.

A conversation is a run of turns, ``<|im_start|>ROLE\\nTEXT<|im_end|>\\n``. A field that the
parser would not return unchanged has its ``%``, ``<|`` and (in roles) line breaks escaped;
every other field stays as it was written. The parser undoes escapes everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START = "<|im_start|>"
END = "<|im_end|>"
#: Escapes in the order in which they are applied; reading undoes them in reverse.
ESCAPES = (("%", "%25"), ("<|", "%3C|"), ("\n", "%0A"))


def _escape(field: Column, escapes: tuple) -> Column:
    for plain, coded in escapes:
        field = F.replace(field, F.lit(plain), F.lit(coded))
    return field


def unescape(field: Column) -> Column:
    """The field as it was before escaping."""
    for plain, coded in reversed(ESCAPES):
        field = F.replace(field, F.lit(coded), F.lit(plain))
    return field


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(f"{END}\n"))


def parse_chat(formatted: Column) -> Column:
    """The turns of a formatted conversation, an array of (role, text); null if it breaks the grammar."""
    close = f"{END}\n"

    def turn(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        body = block.substr(F.length(role) + 2, F.length(block))
        size = F.length(body) - len(close)
        whole = (size >= 0) & (F.instr(body, END) == size + 1) & body.endswith(close)
        return F.when(whole, F.struct(unescape(role).alias("role"),
                                      unescape(body.substr(F.lit(1), size)).alias("text")))

    blocks = F.split(formatted, r"\Q" + START + r"\E", -1)
    turns = F.transform(F.slice(blocks, 2, F.size(blocks)), turn)
    return F.when((F.element_at(blocks, 1) == "") & F.forall(turns, lambda t: t.isNotNull()), turns)


def format_chats(turns: DataFrame) -> DataFrame:
    """Render each conversation of ``turns`` (conv_id, turn, role, text) to one string.

    Returns ``conv_id``, ``formatted`` and ``loss_spans``, the (start, length) in code points,
    from 0, of every assistant text within ``formatted``, in order: the part a model learns.

    Each turn is rendered, parsed again and compared with its source; where they differ, the
    texts and then also the role are escaped until they agree. Turns run by ``turn`` (null
    first), then role and text, so equal turn numbers and repeated rows have a fixed order and
    all are kept. Null roles and texts count as empty, a null ``conv_id`` is a conversation of
    its own, and further columns are not read.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    role, text = F.col("role"), F.col("text")
    source = F.array(F.struct(role.alias("role"), text.alias("text")))
    attempts = [(role, text), (role, _escape(text, ESCAPES[:2])), (_escape(role, ESCAPES), _escape(text, ESCAPES[:2]))]
    fitting = F.coalesce(*[F.when(parse_chat(_render(r, t)) == source, F.struct(r.alias("r"), t.alias("t")))
                           for r, t in attempts])
    rows = rows.select("conv_id", "turn", "role", "text", fitting.alias("as"))
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    piece = _render(F.col("as.r"), F.col("as.t"))
    placed = rows.select(
        "conv_id", F.row_number().over(before).alias("n"), piece.alias("piece"),
        (F.sum(F.length(piece)).over(before.rowsBetween(Window.unboundedPreceding, 0)) - F.length("as.t") - len(END) - 1).alias("start"),
        F.length("as.t").alias("length"), (role == "assistant").alias("learned"))
    whole = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("n", "piece", "start", "length", "learned"))).alias("t"))
    return whole.select(
        "conv_id", F.array_join(F.col("t.piece"), "").alias("formatted"),
        F.transform(F.filter("t", lambda t: t["learned"]),
                    lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias("loss_spans"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back and describe what was read.

    ``turns_sha256`` covers role, line break, text, line break of every turn; ``loss_sha256``
    and ``loss_chars`` the assistant texts found through the loss spans.
    """
    read = format_chats(turns).select(
        "conv_id", "formatted", parse_chat(F.col("formatted")).alias("turns"),
        F.array_join(F.transform("loss_spans", lambda s: unescape(F.col("formatted").substr(
            (s["start"] + 1).cast("int"), s["length"].cast("int")))), "").alias("learned"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
