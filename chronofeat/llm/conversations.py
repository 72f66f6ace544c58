"""Chat formatting of reply trees.

Messages name the message they answer. The branches of a tree are the paths from its root to its
leaves; they are found by self-joins that double the distance each time, so that a conversation of a
thousand turns takes ten. The best branches are then written in a chat template. Control strings
inside texts are escaped by a backslash after their first character (after those that are there
already), which ``unescape`` takes back.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronofeat.llm.store import written

START, END = "<|im_start|>", "<|im_end|>"
# Strings that chat models read as control tokens, in this template and in other common ones.
CONTROLS = (START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_HEADS = "".join(sorted({re.escape(c[0]) for c in CONTROLS}))
_RESTS = "|".join(re.escape(c[1:]) for c in CONTROLS)
_ESCAPE = rf"([{_HEADS}])(\\*)(?={_RESTS})"
_UNESCAPE = re.compile(rf"([{_HEADS}])\\(\\*)(?={_RESTS})")
_TURN = re.compile(rf"{re.escape(START)}([^\n]*)\n(.*?){re.escape(END)}\n", re.DOTALL)


def escape(text: Column) -> Column:
    """The text without any control string."""
    return F.regexp_replace(text, _ESCAPE, r"$1\\$2")


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _UNESCAPE.sub(r"\1\2", text)


def linear_trees(rows: DataFrame) -> DataFrame:
    """Conversations without branches as reply trees: each turn answers the one before.

    Reads conv_id, turn, role and text. Rows of one turn follow by role and text; equal rows all count.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = rows.select(F.col("conv_id").alias("tree_id"), F.row_number().over(order).cast("long").alias("message_id"),
                           "role", "text")
    return numbered.select("tree_id", "message_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias(
        "parent_id"), "role", "text", F.lit(0.0).alias("score"))


def branches(messages: DataFrame, best: int = 1) -> DataFrame:
    """The ``best`` branches of each tree: tree_id, leaf_id, message_id and ``up``, the distance from the leaf.

    Branches rank by their mean score (null: 0), then by the smaller leaf id. A message whose parent
    is missing is a root. Messages that answer each other in a circle belong to no branch. Rows
    without tree or message id are left out; of rows with the same ids one counts.
    """
    nodes = written(messages.where("tree_id is not null and message_id is not null").groupBy("tree_id", "message_id").agg(
        F.min("parent_id").alias("parent_id"), F.max(F.coalesce("score", F.lit(0.0))).alias("score")), "messages")
    parents = nodes.select("tree_id", F.col("message_id").alias("parent_id"))
    jumps = written(nodes.where("parent_id is not null").join(parents, ["tree_id", "parent_id"]).select(
        "tree_id", "message_id", F.col("parent_id").alias("above")), "replies")
    answered = jumps.select("tree_id", F.col("above").alias("message_id")).distinct()
    paths = nodes.join(answered, ["tree_id", "message_id"], "left_anti").select(
        "tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("long").alias("up"))
    roots = nodes.join(jumps, ["tree_id", "message_id"], "left_anti").select("tree_id", "message_id")
    most = nodes.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    step = 1
    while step < most and not jumps.isEmpty():
        further = paths.join(jumps, ["tree_id", "message_id"]).select(
            "tree_id", "leaf_id", F.col("above").alias("message_id"), (F.col("up") + step).alias("up"))
        paths = written(paths.union(further), "paths")
        onward = jumps.select("tree_id", F.col("message_id").alias("above"), F.col("above").alias("top"))
        jumps = written(jumps.join(onward, ["tree_id", "above"]).select(
            "tree_id", "message_id", F.col("top").alias("above")), "jumps")
        step *= 2
    whole = paths.join(roots, ["tree_id", "message_id"], "left_semi").select("tree_id", "leaf_id").distinct()
    scores = paths.join(nodes.select("tree_id", "message_id", "score"), ["tree_id", "message_id"]).groupBy(
        "tree_id", "leaf_id").agg(F.avg("score").alias("score")).join(whole, ["tree_id", "leaf_id"])
    rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf_id"))
    chosen = scores.withColumn("rank", rank).where(F.col("rank") <= best).select("tree_id", "leaf_id")
    return paths.join(chosen, ["tree_id", "leaf_id"])


def format_conversations(messages: DataFrame, best: int = 1, learned_role: str = "assistant") -> DataFrame:
    """The best branches of each tree as chat texts: tree_id, leaf_id, formatted and loss_spans.

    ``loss_spans`` are the code-point spans of the learned role's texts. A null text or role is empty.
    """
    texts = messages.select("tree_id", "message_id", F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text")).dropDuplicates(["tree_id", "message_id"])
    role = escape(F.regexp_replace(F.regexp_replace("role", r"\\", r"\\\\"), "\n", r"\\n"))
    turn = F.struct(-F.col("up"), F.concat(F.lit(START), role, F.lit("\n")).alias("head"), escape(F.col("text")).alias("body"),
                    (F.col("role") == learned_role).alias("learned"))
    turns = branches(messages, best).join(texts, ["tree_id", "message_id"]).groupBy("tree_id", "leaf_id").agg(
        F.sort_array(F.collect_list(turn)).alias("turns"))
    tail = END + "\n"
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state: Column, t: Column) -> Column:
        begin = state["at"] + F.length(t["head"])
        end = begin + F.length(t["body"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct((end + len(tail)).alias("at"), F.when(t["learned"], F.concat(state["spans"], span)).otherwise(
            state["spans"]).alias("spans"))

    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(tail))), "")
    return turns.select("tree_id", "leaf_id", whole.alias("formatted"),
                        F.aggregate("turns", start, add, lambda state: state["spans"]).alias("loss_spans"))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    def role(x: str) -> str:
        return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(x))
    return [(role(m[1]), unescape(m[2])) for m in _TURN.finditer(formatted)]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold when read back, for comparing them with their source.

    Returns conv_id, n_turns, turns_sha256 (role, line feed, text, line feed of each turn), loss_chars
    and loss_sha256 (the text under the loss spans, unescaped) and formatted_chars.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, text, spans in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                turns = read_turns(text)
                learned = "".join(unescape(text[s["start"]:s["end"]]) for s in spans)
                rows.append({"conv_id": name, "n_turns": len(turns), "turns_sha256": sha256("".join(
                    f"{role}\n{said}\n" for role, said in turns).encode()).hexdigest(), "loss_chars": len(learned),
                    "loss_sha256": sha256(learned.encode()).hexdigest(), "formatted_chars": len(text)})
            yield from pa.Table.from_pylist(rows, schema).to_batches()

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    return formatted.select(F.col("tree_id").cast("long"), "formatted", "loss_spans").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
