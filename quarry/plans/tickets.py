"""Ticket corpus: normalisation, chunking, the sparse term index, sync and health rules.

A raw ticket row has ``key, summary, description, status, priority, assignee,
labels, components, acceptance_criteria, comments (array<struct<author,
created, body>>), updated_at, resolution, blocked_reason``.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from quarry.functions import text as T
from quarry.session import ship_package, stored

RESOLVED_STATUSES = ["done", "closed", "resolved", "cancelled"]
HIGH_PRIORITIES = ["highest", "critical", "blocker", "high"]
BLOCKED_STATUSES = ["blocked", "escalated"]

# Chunk size limits for the comment chunk, per retrieval profile.
COMMENT_LIMITS = {"backend": 2400, "library": 2200}

TICKET_COLUMNS = ["ticket_key", "project_key", "summary", "description", "status", "priority", "assignee",
                  "labels", "components", "acceptance_criteria", "comment_count"]


def _clean_list(c: Column) -> Column:
    cleaned = F.transform(T.clean_markup_array(c), lambda x: F.lower(x))
    return F.array_sort(F.array_distinct(F.filter(cleaned, lambda x: x.isNotNull() & (x != ""))))


def normalize_tickets(raw: DataFrame) -> DataFrame:
    """Upper-case key, project from the key prefix, cleaned text, defaults, tidy labels and comments.

    Comments with an empty body are dropped and, of equal bodies, only the
    first is kept (a per-ticket array filter, no shuffle).
    """
    raw_comments = F.coalesce("comments", F.array().cast(raw.schema["comments"].dataType))
    bodies_clean = T.clean_markup_array(F.transform(raw_comments, lambda c: c["body"]))
    comments = F.transform(raw_comments, lambda c, i: F.struct(
        c["author"].alias("author"), c["created"].alias("created"), F.get(F.col("_bodies"), i).alias("body")))
    df = (raw.withColumn("_bodies", bodies_clean).withColumn("ticket_key", F.upper(F.trim("key")))
          .withColumn("project_key", F.substring_index(F.col("ticket_key"), "-", 1))
          .withColumn("summary", T.clean_markup("summary"))
          .withColumn("description", T.clean_markup("description"))
          .withColumn("status", F.coalesce(T.clean_markup("status"), F.lit("Unknown")))
          .withColumn("priority", F.coalesce(T.clean_markup("priority"), F.lit("Medium")))
          .withColumn("labels", _clean_list(F.coalesce("labels", F.array().cast("array<string>"))))
          .withColumn("components", _clean_list(F.coalesce("components", F.array().cast("array<string>"))))
          .withColumn("acceptance_criteria", F.filter(
              T.clean_markup_array(F.coalesce("acceptance_criteria", F.array().cast("array<string>"))),
              lambda x: x.isNotNull() & (x != "")))
          .withColumn("_c", F.filter(comments, lambda c: c["body"].isNotNull() & (c["body"] != ""))))
    bodies = F.transform("_c", lambda c: c["body"])
    first_only = F.filter("_c", lambda c, i: F.array_position(bodies, c["body"]) == i + 1)
    return (df.withColumn("comments", first_only).drop("_c", "_bodies")
            .withColumn("comment_count", F.size("comments").cast("int")))


def _join_parts(parts: list[Column]) -> Column:
    trimmed = F.filter(F.array(*[F.trim(p) for p in parts]), lambda x: x.isNotNull() & (x != ""))
    return F.array_join(trimmed, " ")


def chunk_tickets(tickets: DataFrame, profile: str = "backend") -> DataFrame:
    """Up to three chunks per ticket: overview, acceptance criteria (if any), last five comments (if any)."""
    limit = COMMENT_LIMITS[profile]
    key = F.col("ticket_key")
    overview = _join_parts([key, F.col("summary"), F.col("description"), F.col("status"), F.col("priority"),
                            F.coalesce(F.col("assignee"), F.lit("unassigned")), F.array_join("labels", " "),
                            F.array_join("components", " "), F.col("blocked_reason")])
    ac = F.when(F.size("acceptance_criteria") > 0,
                F.concat(key, F.lit(" acceptance criteria "), F.array_join("acceptance_criteria", " ")))
    last5 = F.slice("comments", F.greatest(F.size("comments") - 4, F.lit(1)), 5)
    rendered = F.array_join(F.transform(last5, lambda c: _join_parts(
        [c["author"], c["created"].cast("string"), c["body"]])), " ")
    comments = F.when(F.size("comments") > 0,
                      T.truncate(T.clean_markup(F.concat(key, F.lit(" comments "), rendered)), limit))
    chunks = F.filter(F.array(
        F.struct(F.lit("overview").alias("section"), overview.alias("text")),
        F.struct(F.lit("acceptance_criteria").alias("section"), ac.alias("text")),
        F.struct(F.lit("comments").alias("section"), comments.alias("text"))), lambda s: s["text"].isNotNull())
    out = tickets.select("ticket_key", F.inline(chunks))
    return out.select(F.concat_ws(":", "ticket_key", "section").alias("chunk_id"), "ticket_key", "section", "text")


def _count_tokens(texts):
    import re

    token = re.compile(T.WORD_TOKEN)
    out = []
    for text in texts:
        counts: dict[str, int] = {}
        if text:
            for tok in token.findall(text):
                tok = tok.lower()
                counts[tok] = counts.get(tok, 0) + 1
        out.append(counts)
    return out


TERMS = ArrayType(StructType([StructField("token", StringType()), StructField("count", LongType()), StructField("weight", DoubleType())]))


def term_lists(docs: DataFrame, text_col: str = "text", rows: int = 512) -> DataFrame:
    """The other columns with ``terms``: each distinct token's count, and that divided by the text's Euclidean norm.

    There is no IDF and no hashing. Texts are counted ``rows`` at a time, so a task's memory depends neither on the
    size of the table nor on Arrow's batches, and there is no shuffle.
    """
    ship_package(docs.sparkSession)
    frame = docs.select(*[c for c in docs.columns if c != text_col], F.col(text_col).cast("string").alias("terms"))
    schema = StructType([*frame.schema.fields[:-1], StructField("terms", TERMS)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                counted = _count_tokens(part.column(part.num_columns - 1).to_pylist())
                sizes = np.array([len(counts) for counts in counted])
                norms = np.array([sum(n * n for n in counts.values()) for counts in counted], float) ** 0.5
                counts = np.array([n for counts in counted for n in counts.values()], np.int64)
                tokens = pa.array([token for counts in counted for token in counts], pa.string())
                terms = pa.StructArray.from_arrays([tokens, pa.array(counts), pa.array(counts / np.repeat(norms, sizes))],
                                                   ["token", "count", "weight"])
                lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), terms)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], lists], batch.schema.names)

    return frame.mapInArrow(count, schema)


def term_vectors(docs: DataFrame, id_col: str, text_col: str = "text") -> DataFrame:
    """One row per document and token of :func:`term_lists`."""
    return term_lists(docs.select(id_col, text_col), text_col).select(id_col, F.inline("terms"))


def term_vectors_sql(docs: DataFrame, id_col: str, text_col: str = "text") -> DataFrame:
    """The same vectors with built-in functions only (explode, count per token, norm per document)."""
    counts = (docs.select(id_col, F.explode(T.word_tokens(text_col)).alias("token"))
              .groupBy(id_col, "token").agg(F.count(F.lit(1)).alias("count")))
    norm = F.sqrt(F.sum(F.col("count") * F.col("count")).over(Window.partitionBy(id_col)))
    return counts.withColumn("weight", F.col("count") / norm)


def term_index(chunks: DataFrame) -> DataFrame:
    return term_vectors(chunks, "chunk_id").select("chunk_id", "token", "count", "weight")


# ---------------------------------------------------------------- fingerprints and sync

def fingerprint(df: DataFrame, cols: list[str] | None = None) -> Column:
    """SHA-256 of the row serialised with keys in sorted order (column order does not matter)."""
    cols = sorted(cols or df.columns)
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)


def content_sums(fingerprinted: DataFrame, fp: str = "fingerprint") -> tuple[int, int, int]:
    """Two sums of the rows' hashes and the row count; those of joined tables add up."""
    row = fingerprinted.agg(
        F.sum(F.conv(F.substring(fp, 1, 15), 16, 10).cast("decimal(38,0)")).alias("s"),
        F.sum(F.conv(F.substring(fp, 16, 15), 16, 10).cast("decimal(38,0)")).alias("t"),
        F.count(F.lit(1)).alias("n")).first()
    return int(row["s"] or 0), int(row["t"] or 0), row["n"]


def version_of(sums: tuple[int, int, int]) -> str:
    return hashlib.sha256(":".join(map(str, sums)).encode()).hexdigest()


def table_version(fingerprinted: DataFrame, fp: str = "fingerprint") -> str:
    """Order-free version hash: a sum of per-row 64-bit hashes plus the row count.

    Addition is commutative, so the value ignores row order and partitioning
    and sees repeats; it changes whenever a row is added, removed or changed.
    """
    return version_of(content_sums(fingerprinted, fp))


CONTENT_COLUMNS = ["ticket_key", "project_key", "summary", "description", "status", "priority", "assignee",
                   "labels", "components", "acceptance_criteria", "comments", "resolution", "blocked_reason"]


def judge_batch(held: DataFrame, incoming: DataFrame, updated_since=None) -> tuple[DataFrame, DataFrame]:
    """Compare a normalised batch with the ``fingerprint`` held for each ``ticket_key``.

    Returns the action for each incoming record (created, updated, unchanged, or skipped for an empty key)
    and the created and updated tickets with their fingerprint. Within the batch the newest ``updated_at``
    per key wins. Both are read from one stored table, so the batch is only compared once.
    """
    batch = incoming
    if updated_since is not None:
        batch = batch.filter(F.col("updated_at") >= F.lit(updated_since))
    batch = batch.withColumn("fingerprint", fingerprint(batch, CONTENT_COLUMNS))
    others = [c for c in batch.columns if c != "ticket_key"]
    newest = batch.groupBy("ticket_key").agg(F.max_by(F.struct(*others), F.struct("updated_at", "fingerprint")).alias("_b"),
                                             F.count(F.lit(1)).alias("_records"))
    known = held.filter(F.col("ticket_key") != "").select("ticket_key", F.col("fingerprint").alias("_held"))
    action = (F.when(F.col("ticket_key").isNull() | (F.col("ticket_key") == ""), "skipped")
              .when(F.col("_held").isNull(), "created")
              .when(F.col("_held") != F.col("_b.fingerprint"), "updated").otherwise("unchanged"))
    judged = newest.join(known, "ticket_key", "left").withColumn("action", action)
    changed = F.col("action").isin("created", "updated")
    judged = stored(judged.select("ticket_key", "action", "_records", F.when(changed, F.col("_b")).alias("_b")), "judged_tickets")
    actions = (judged.select("ticket_key", "action", F.explode(F.array_repeat(F.lit(0), F.col("_records").cast("int"))))
               .select("ticket_key", "action"))
    return actions, judged.filter(changed).select("ticket_key", *[F.col(f"_b.{c}").alias(c) for c in others])


def changed_tickets(held: DataFrame, incoming: DataFrame, part: str) -> DataFrame:
    """The created and updated tickets of a batch with their fingerprint, ``action`` and number of ``records``.

    They are judged as by :func:`judge_batch`. Both sides have the column ``part``, which the ticket key decides. Whole
    tickets are shuffled once, by that column, so rows that share its value lie together.
    """
    keyed = incoming.filter(F.col("ticket_key").isNotNull() & (F.col("ticket_key") != ""))
    keyed = keyed.withColumn("fingerprint", fingerprint(keyed, CONTENT_COLUMNS))
    others = [c for c in keyed.columns if c not in ("ticket_key", part)]
    rows = keyed.select(part, "ticket_key", F.struct(*others).alias("_b"), F.lit(None).cast("string").alias("_held"))
    known = held.select(part, "ticket_key", F.lit(None).cast(rows.schema["_b"].dataType).alias("_b"), F.col("fingerprint").alias("_held"))
    age = F.when(F.col("_b").isNotNull(), F.struct("_b.updated_at", "_b.fingerprint"))
    newest = rows.union(known).repartition(part).groupBy(part, "ticket_key").agg(
        F.max_by("_b", age).alias("_b"), F.max("_held").alias("_held"), F.count("_b").alias("records"))
    fresh = newest.where((F.col("records") > 0) & ~F.col("_held").eqNullSafe(F.col("_b.fingerprint")))
    return fresh.select("ticket_key", *[F.col(f"_b.{c}").alias(c) for c in others], part, "records",
                        F.when(F.col("_held").isNull(), "created").otherwise("updated").alias("action"))


def sync_tickets(current: DataFrame, incoming: DataFrame, updated_since=None) -> tuple[DataFrame, DataFrame]:
    """Upsert a normalised batch into the snapshot by content fingerprint.

    Returns (actions, new snapshot), see :func:`judge_batch`. Nothing is deleted; updated tickets are replaced whole.
    """
    known = current.select("ticket_key", fingerprint(current, CONTENT_COLUMNS).alias("fingerprint"))
    actions, changed = judge_batch(known, incoming, updated_since)
    snapshot = (current.join(changed.select("ticket_key"), "ticket_key", "left_anti")
                .unionByName(changed.select(*current.columns)))
    return actions, snapshot


def refresh_index(index: DataFrame, changed_keys: DataFrame, new_tickets: DataFrame,
                  profile: str = "backend") -> DataFrame:
    """Replace postings of changed tickets only; equals a full rebuild over the new snapshot."""
    keep = index.withColumn("ticket_key", F.substring_index("chunk_id", ":", 1)).join(
        changed_keys.select("ticket_key"), "ticket_key", "left_anti").drop("ticket_key")
    fresh_tickets = new_tickets.join(changed_keys.select("ticket_key"), "ticket_key", "left_semi")
    fresh = term_index(chunk_tickets(fresh_tickets, profile))
    return keep.unionByName(fresh)


# ---------------------------------------------------------------- health rules

FINDING_RULES = ["blocked", "high_priority_unresolved", "unclear_requirements", "repeated_failure",
                 "long_inactivity", "many_comments", "missing_assignee", "missing_acceptance_criteria",
                 "needs_escalation"]
UNCLEAR_WORDS = ["unclear", "requirements", "tbd", "confirm"]


def is_resolved(df_status: Column, resolution: Column) -> Column:
    return resolution.isNotNull() | F.lower(df_status).isin(RESOLVED_STATUSES)


def ticket_findings(tickets: DataFrame, as_of: dt.date, inactive_days: int = 14,
                    many_comments: int = 4) -> DataFrame:
    """Nine health rules in one scan; one row per ticket and firing rule with a severity."""
    status = F.lower("status")
    prio = F.lower("priority")
    resolved = is_resolved(F.col("status"), F.col("resolution"))
    high = prio.isin(HIGH_PRIORITIES)
    # Missing parts count as empty, so that a ticket without a description is judged by the rest.
    named = F.concat_ws(" ", "summary", F.array_join("labels", " "))
    text_tokens = T.word_tokens(F.concat_ws(" ", named, "description"))
    no_criteria = F.size("acceptance_criteria") == 0
    unclear = no_criteria | F.arrays_overlap(text_tokens, F.array(*[F.lit(w) for w in UNCLEAR_WORDS]))
    blocked = status.isin(BLOCKED_STATUSES) | F.col("blocked_reason").isNotNull()
    repeated = F.array_contains(T.word_tokens(named), "repeated") | (status == "reopened")
    idle = F.datediff(F.lit(as_of), F.to_date("updated_at")) >= inactive_days
    rules = [
        ("blocked", blocked, "status blocked or escalated"),
        ("high_priority_unresolved", high & ~resolved, "high priority and unresolved"),
        ("unclear_requirements", unclear, "missing criteria or unclear wording"),
        ("repeated_failure", repeated, "repeated failure or reopened"),
        ("long_inactivity", ~resolved & idle, f"no update for {inactive_days}+ days"),
        ("many_comments", F.col("comment_count") >= many_comments, f"{many_comments}+ comments"),
        ("missing_assignee", F.col("assignee").isNull() & ~resolved, "no assignee"),
        ("missing_acceptance_criteria", no_criteria & ~resolved, "no acceptance criteria"),
        ("needs_escalation", high & ~resolved & (blocked | repeated), "high, unresolved and blocked or repeated"),
    ]
    fired = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)),
                                      F.struct(F.lit(name).alias("category"), F.lit(why).alias("reason")))
                               for name, cond, why in rules]), lambda x: x.isNotNull())
    severity = F.when(prio.isin("highest", "critical"), "S1").when(prio == "high", "S2").otherwise("S3")
    return (tickets.select("ticket_key", severity.alias("severity"), F.inline(fired))
            .select("ticket_key", "category", "severity", "reason"))


def flatten_export(tickets: DataFrame) -> DataFrame:
    """Flat ticket export with joined lists, counts and chosen custom fields."""
    return tickets.select(
        "ticket_key", "summary", "status", "priority", "assignee",
        F.array_join("labels", ", ").alias("labels"), F.array_join("components", ", ").alias("components"),
        F.array_join("acceptance_criteria", " | ").alias("acceptance_criteria"),
        F.col("comment_count").cast("int"),
        F.coalesce(F.size("links") if "links" in tickets.columns else F.lit(0), F.lit(0)).cast("int")
        .alias("linked_issue_count"),
        F.lit(None).cast("string").alias("severity"), F.lit(None).cast("string").alias("customer_impact"),
        F.col("blocked_reason").cast("string").alias("blocked_reason"),
        F.lit(None).cast("int").alias("repeated_failure_count"))
