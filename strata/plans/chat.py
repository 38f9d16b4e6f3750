"""Conversation history: transcripts, token-budget trimming, summary
buffers, retrieval prompts and a stateful history stream.

Messages are ``conversations`` rows; exact repeated rows are one message.
Within a conversation they are ordered by turn, then role, then text (a
NULL text counts as empty; a NULL turn or role sorts as the oldest). Budgets walk back from the newest message; as
costs are never negative the running total only grows, so "keep while the
total fits, stop at the first that does not" is a running-sum filter over a
window partitioned by conversation.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.window import Window

from strata.session import scratch_path
from strata.sources.tables import scan_table, stream_table

MESSAGE_COST = 10
TOKEN_BUDGET = 20
WORD_LIMIT = 300


def messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct messages."""
    return distinct_messages(scan_table(spark, base_dir, "conversations"))


def distinct_messages(rows: DataFrame) -> DataFrame:
    return rows.select("conv_id", "turn", "role", "text").dropDuplicates()


def _oldest_first() -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role").asc_nulls_first(), F.col("text").asc_nulls_first()]


def _newest_first() -> list[Column]:
    return [F.col("turn").desc_nulls_last(), F.col("role").desc_nulls_last(), F.col("text").desc_nulls_last()]


def within_budget(msgs: DataFrame, cost: Column, budget: int) -> DataFrame:
    """Messages whose running cost, summed from the newest back, stays
    within ``budget``; ``position`` numbers them oldest first."""
    back = Window.partitionBy("conv_id").orderBy(*_newest_first()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kept = msgs.withColumn("_run", F.sum(cost).over(back)).filter(F.col("_run") <= budget)
    fwd = Window.partitionBy("conv_id").orderBy(*_oldest_first())
    return kept.withColumn("position", F.row_number().over(fwd).cast("int")).drop("_run")


def assemble_transcripts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One transcript per conversation: 'role: text' lines in order."""
    m = messages(spark, base_dir)
    line = F.concat(F.coalesce("role", F.lit("")), F.lit(": "), F.coalesce("text", F.lit("")))
    packed = m.groupBy("conv_id").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.array_sort(F.collect_list(F.struct("turn", "role", "text", line.alias("line")))).alias("ms"))
    return packed.select("conv_id", "n_messages",
                         F.array_join(F.transform("ms", lambda x: x["line"]), "\n").alias("transcript"))


def trim_history(msgs: DataFrame, cost: int = MESSAGE_COST, budget: int = TOKEN_BUDGET) -> DataFrame:
    return within_budget(msgs, F.lit(cost), budget).select("conv_id", "turn", "role", "text", "position")


def trim_chat_history(spark: SparkSession, base_dir: str, cost: int = MESSAGE_COST,
                      budget: int = TOKEN_BUDGET) -> DataFrame:
    """Each conversation's newest whole messages within the token budget."""
    return trim_history(messages(spark, base_dir), cost, budget)


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0))


def summary_buffer_split(spark: SparkSession, base_dir: str, limit: int = WORD_LIMIT) -> DataFrame:
    """Every message marked 'buffer' (newest, within the word limit) or
    'summary' (the first that exceeds it and all older)."""
    m = messages(spark, base_dir)
    back = Window.partitionBy("conv_id").orderBy(*_newest_first()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = F.sum(word_count(F.col("text"))).over(back)
    return m.select("conv_id", "turn", "role",
                    F.when(run <= limit, F.lit("buffer")).otherwise(F.lit("summary")).alias("part"))


def render_prompts(spark: SparkSession, base_dir: str, cost: int = MESSAGE_COST,
                   budget: int = TOKEN_BUDGET) -> DataFrame:
    """A retrieval prompt per conversation: the trimmed history before the
    latest user message, then that message as the question."""
    m = messages(spark, base_dir)
    order = F.struct("turn", "role", "text")
    question = (m.filter(F.col("role") == "user").groupBy("conv_id")
                .agg(F.max_by(F.struct("turn", "role", "text"), order).alias("q")))
    before = m.join(question, "conv_id").filter(order < F.struct("q.turn", "q.role", "q.text"))
    history = trim_history(before.select("conv_id", "turn", "role", "text"), cost, budget)
    hist = (history.groupBy("conv_id")
            .agg(F.array_sort(F.collect_list(F.struct("position", F.coalesce("text", F.lit("")).alias("t"))))
                 .alias("h")))
    body = F.coalesce(F.array_join(F.transform("h", lambda x: F.concat(F.lit("<conversation>"), x["t"],
                                                                       F.lit("</conversation>"))), ""), F.lit(""))
    return (question.join(hist, "conv_id", "left")
            .select("conv_id", F.concat(F.lit("<conversations>"), body, F.lit("</conversations>\n<question>"),
                                        F.coalesce(F.col("q.text"), F.lit("")), F.lit("</question>"))
                    .alias("prompt")))


# --------------------------------------------------------------------------
# Streaming history

HISTORY_OUT = T.StructType([
    T.StructField("conv_id", T.LongType()), T.StructField("version", T.LongType()),
    T.StructField("turn", T.LongType()), T.StructField("role", T.StringType()),
    T.StructField("text", T.StringType()), T.StructField("position", T.IntegerType()),
])
HISTORY_STATE = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("turns", T.ArrayType(T.LongType())), T.StructField("roles", T.ArrayType(T.StringType())),
    T.StructField("texts", T.ArrayType(T.StringType())),
    T.StructField("evicted", T.BooleanType()), T.StructField("ev_turn", T.LongType()),
    T.StructField("ev_role", T.StringType()), T.StructField("ev_text", T.StringType()),
])


def _order_key(turn, role, text):
    """Message order: a NULL turn, role or text sorts as the oldest, as in the
    batch jobs."""
    return (turn is not None, turn if turn is not None else 0, role is not None, role or "", text is not None, text or "")


def _history_updates(cost: int, budget: int):
    keep_n = budget // cost if cost > 0 else None

    def update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (conv_id,) = key
        if state.exists:
            version, turns, roles, texts, evicted, ev_turn, ev_role, ev_text = state.get
            kept = list(zip(turns, roles, texts))
        else:
            version, kept, evicted, ev_turn, ev_role, ev_text = 0, [], False, None, None, None
        seen = set(kept)
        boundary = _order_key(ev_turn, ev_role, ev_text) if evicted else None
        for pdf in batches:
            for t, r, x in zip(pdf["turn"], pdf["role"], pdf["text"]):
                t = None if pd.isna(t) else int(t)
                r = None if r is None or (isinstance(r, float) and pd.isna(r)) else r
                x = None if x is None or (isinstance(x, float) and pd.isna(x)) else x
                msg = (t, r, x)
                if msg in seen:
                    continue
                if boundary is not None and _order_key(*msg) <= boundary:
                    continue
                seen.add(msg)
                kept.append(msg)
        kept.sort(key=lambda m: _order_key(*m))
        n_keep = len(kept) if keep_n is None else min(len(kept), keep_n)
        dropped, kept = kept[:len(kept) - n_keep], kept[len(kept) - n_keep:]
        if dropped:
            evicted = True
            ev_turn, ev_role, ev_text = dropped[-1]
        version += 1
        state.update((version, [m[0] for m in kept], [m[1] for m in kept], [m[2] for m in kept],
                      evicted, ev_turn, ev_role, ev_text))
        yield pd.DataFrame({"conv_id": [conv_id] * len(kept), "version": [version] * len(kept),
                            "turn": [m[0] for m in kept], "role": [m[1] for m in kept],
                            "text": [m[2] for m in kept], "position": list(range(1, len(kept) + 1))})

    return update


def stream_history(spark: SparkSession, stream: DataFrame, out_dir: str, cost: int = MESSAGE_COST,
                   budget: int = TOKEN_BUDGET) -> DataFrame:
    """Keep each conversation's trimmed tail as state across micro-batches
    and append a new version of it whenever messages arrive; return the
    latest version per conversation. State holds at most ``budget // cost``
    messages and the newest evicted key per conversation, and lives in the
    checkpoint, so a restart resumes it."""
    data_dir = os.path.join(out_dir, "data")
    updates = (stream.select("conv_id", "turn", "role", "text").groupBy("conv_id")
               .applyInPandasWithState(_history_updates(cost, budget), HISTORY_OUT, HISTORY_STATE,
                                       "append", GroupStateTimeout.NoTimeout))
    (updates.writeStream.format("parquet").outputMode("append").option("path", data_dir)
     .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
     .trigger(availableNow=True).start().awaitTermination())
    return latest_history(spark.read.schema(HISTORY_OUT).parquet(data_dir))


def latest_history(versions: DataFrame) -> DataFrame:
    """The newest emitted version of every conversation's history."""
    last = versions.groupBy("conv_id").agg(F.max("version").alias("version"))
    return versions.join(last, ["conv_id", "version"]).select("conv_id", "turn", "role", "text", "position")


def session_history_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """Stream the conversation table through the stateful history keeper."""
    out_dir = out_dir or scratch_path(spark, "chat-history")
    return stream_history(spark, stream_table(spark, base_dir, "conversations", files_per_batch), out_dir)


# Reference SQL (DuckDB) stating the same results, used by the tests.

_MSG = "(SELECT DISTINCT conv_id, turn, role, text FROM conversations)"
# A NULL turn, role or text sorts as the oldest, in both directions.
_ORD = "turn NULLS FIRST, role NULLS FIRST, text NULLS FIRST"
_RORD = "turn DESC NULLS LAST, role DESC NULLS LAST, text DESC NULLS LAST"

ASSEMBLE_TRANSCRIPTS_SQL = f"""
SELECT conv_id, count(*), string_agg(coalesce(role, '') || ': ' || coalesce(text, ''), chr(10) ORDER BY {_ORD})
FROM {_MSG} GROUP BY conv_id
"""

TRIM_CHAT_HISTORY_SQL = f"""
WITH r AS (SELECT *, sum(10) OVER (PARTITION BY conv_id ORDER BY {_RORD}
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM {_MSG})
SELECT conv_id, turn, role, text, CAST(row_number() OVER (PARTITION BY conv_id ORDER BY {_ORD}) AS INT)
FROM r WHERE run <= 20
"""

SUMMARY_BUFFER_SPLIT_SQL = f"""
WITH w AS (SELECT *, len(regexp_extract_all(coalesce(text, ''), '\\S+')) AS words FROM {_MSG}),
r AS (SELECT *, sum(words) OVER (PARTITION BY conv_id ORDER BY {_RORD}
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM w)
SELECT conv_id, turn, role, CASE WHEN run <= 300 THEN 'buffer' ELSE 'summary' END FROM r
"""

RENDER_PROMPTS_SQL = f"""
WITH m AS (SELECT *, coalesce(text, '') AS tk,
                  row_number() OVER (PARTITION BY conv_id ORDER BY {_ORD}) AS ord FROM {_MSG}),
q AS (SELECT conv_id, ord AS qord, text AS qtext
      FROM (SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY ord DESC) AS rk
            FROM m WHERE role = 'user') WHERE rk = 1),
b AS (SELECT m.*, sum(10) OVER (PARTITION BY m.conv_id ORDER BY m.ord DESC
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
      FROM m JOIN q ON m.conv_id = q.conv_id WHERE m.ord < q.qord),
h AS (SELECT conv_id, string_agg('<conversation>' || tk || '</conversation>', '' ORDER BY ord) AS body
      FROM b WHERE run <= 20 GROUP BY conv_id)
SELECT q.conv_id, '<conversations>' || coalesce(h.body, '') || '</conversations>' || chr(10) || '<question>'
       || coalesce(q.qtext, '') || '</question>'
FROM q LEFT JOIN h ON q.conv_id = h.conv_id
"""

SESSION_HISTORY_STREAM_SQL = TRIM_CHAT_HISTORY_SQL
