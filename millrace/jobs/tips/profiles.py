"""Business profiles, backfilled from topic history and then updated incrementally by a stream."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnull, lit, posexplode
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from millrace.functions.payloads import fingerprint
from millrace.jobs.tips.dedup import TIP_DEDUP_KEYS
from millrace.jobs.tips.records import select_tips
from millrace.operators.joins import prefilter_for_join
from millrace.session import cached
from millrace.sources import offsets
from millrace.sources.topics import Topic, end_offsets
from millrace.storage.filesystem import FileSystem
from millrace.storage.folders import AppendJournal, declare_schema, read_folder
from millrace.storage.keyed import KeyedTable
from millrace.streaming.batches import Batch, for_each_batch
from millrace.streaming.settings import StreamSettings

_BACKFILL = "backfill"
_COUNTS = ("tip_count", "user_count", "backfilled_tips")


class BusinessProfiles:
    """Per-business distinct tip and user counts, backfilled tip count and latest arrival time.

    Each tip and each (user, business) pair must be counted once across backfill and streaming,
    but a batch job cannot seed streaming state. The fingerprints already counted are therefore
    stored in a table next to the profiles, and each write counts only those missing from it.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        merge_exprs = [F.sum(name).alias(name) for name in _COUNTS]
        merge_exprs.append(F.max("last_received").alias("last_received"))
        self._spark = spark
        self._folder = folder
        self._table = KeyedTable(spark, f"{folder}/table", ["business_id"], merge_exprs)
        self._counted = f"{folder}/counted"
        declare_schema(
            spark, self._counted, StructType.fromDDL("fingerprint binary, tag string")
        )

    def read(self) -> DataFrame:
        """Return one row per business. Available once the backfill has completed."""
        return self._table.read()

    def backfill(self, topic: Topic, cutoff: datetime) -> str:
        """Backfill each partition up to its last record received before ``cutoff``.

        Returns the offsets to start streaming from, which the first call persists. Later calls
        finish an incomplete backfill or, once it is complete, just return those offsets.
        """

        def compute_end_offsets() -> str:
            return json.dumps(
                end_offsets(topic.read().filter(col("received_at") < cutoff))
            )

        def run_backfill() -> str:
            stored_offsets = json.loads(
                fs.remember(f"{self._folder}/history_ends.json", compute_end_offsets)
            )
            next_offsets = {
                int(partition): offset for partition, offset in stored_offsets.items()
            }
            is_after_backfill = offsets.at_or_after(
                offsets.Position(offsets.EARLIEST_OFFSET, next_offsets)
            )
            history = _build_fact_rows(topic.read().filter(~is_after_backfill))
            grouped = history.groupBy("fingerprint", "business_id", "is_tip")
            # The backfill runs first, so there are no existing fingerprints to look up.
            with cached(
                grouped.agg(F.max("received_at").alias("received_at"))
            ) as facts:
                flagged_facts = facts.withColumn("is_new", lit(True))
                self._count(flagged_facts, _BACKFILL, AppendJournal(self._spark))
            return offsets.offsets_json(topic.name, next_offsets)

        fs = FileSystem(self._spark)
        return fs.remember(f"{self._folder}/handover.json", run_backfill)

    def follow(
        self,
        topic: Topic,
        backfill_cutoff: datetime,
        settings: StreamSettings,
        records_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Complete the :meth:`backfill`, then start streaming from its end offsets."""

        def process_batch(batch: Batch) -> None:
            self._add(batch.rows, batch.tag, batch.journal)

        starting_offsets = self.backfill(topic, backfill_cutoff)
        records = topic.stream(starting_offsets, records_per_batch, settings.checkpoint)
        return for_each_batch(records, process_batch, settings)

    def _add(self, records: DataFrame, tag: str, journal: AppendJournal) -> None:
        """Deduplicate a batch against the stored fingerprints and add it to the profiles.

        Fingerprints stored under the same tag are ignored, so a retry produces the same counts.
        """
        # The fingerprint determines business_id and is_tip. Grouping by it alone leaves the facts
        # already partitioned and sorted on the join key.
        agg_exprs = [
            F.max(name).alias(name) for name in ("business_id", "is_tip", "received_at")
        ]
        with cached(
            _build_fact_rows(records).groupBy("fingerprint").agg(*agg_exprs)
        ) as facts:
            seen_fingerprints = read_folder(self._spark, self._counted).filter(
                col("tag") != tag
            )
            joined = facts.join(
                prefilter_for_join(seen_fingerprints, facts.select("fingerprint")),
                "fingerprint",
                "left",
            )
            with cached(
                joined.withColumn("is_new", isnull("tag")).drop("tag")
            ) as flagged_facts:
                self._count(flagged_facts, tag, journal)

    def _count(
        self, flagged_facts: DataFrame, tag: str, journal: AppendJournal
    ) -> None:
        """Add the facts flagged ``is_new`` to the profile counts and record their fingerprints."""
        is_new, is_tip = col("is_new"), col("is_tip")
        # The upsert aggregates these rows per business before writing them.
        increments = flagged_facts.select(
            "business_id",
            (is_new & is_tip).cast("bigint"),
            (is_new & ~is_tip).cast("bigint"),
            (is_new & is_tip & lit(tag == _BACKFILL)).cast("bigint"),
            "received_at",
        )
        self._table.upsert(
            increments.toDF("business_id", *_COUNTS, "last_received"), tag
        )
        new_fingerprints = flagged_facts.filter(is_new).select(
            "fingerprint", lit(tag).alias("tag")
        )
        journal.append(new_fingerprints, self._counted, tag)


def _build_fact_rows(records: DataFrame) -> DataFrame:
    """Explode each record into two rows: one for the tip and one for its (user, business) pair.

    Records with a null user or business ID are dropped.
    """
    tips = select_tips(records, *TIP_DEDUP_KEYS, "received_at")
    fingerprints = array(
        fingerprint(*TIP_DEDUP_KEYS, "is_tip"), fingerprint("user_id", "business_id")
    )
    return (
        tips.dropna(subset=["user_id", "business_id"])
        .withColumn("is_tip", lit(True))
        .select(
            "business_id",
            "received_at",
            posexplode(fingerprints).alias("kind", "fingerprint"),
        )
        .select(
            "fingerprint",
            "business_id",
            (col("kind") == 0).alias("is_tip"),
            "received_at",
        )
    )
