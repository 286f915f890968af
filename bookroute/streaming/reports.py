"""Report rows, ledger additions, funnel totals and snapshots from a stream
of landed extracts.

The stream follows the log of the landing area, which has an entry per extract,
and reads the rows of the extracts that a micro-batch names. It may name many;
they count in arrival order (``landed_at``, then ``extract_id``). The landing area
keeps all rows; where older extracts matter again, they are read there once more.

State lives in tables under the store, every row tagged with the epoch
(micro-batch id) that wrote it, and each batch overwrites only its own
epoch's folders. Keys and their claims are kept by month, and a batch reads only
the months of its extracts. It reads only state of earlier epochs, so replaying a
batch after a failure reproduces it exactly. Together with the stream's
checkpoint this gives each file's effect once.

Rules per batch, equal to judging counted extracts one by one in arrival order:

- A keyed row passing the status and deny filters is a candidate; the key's
  claim is the earliest candidate in arrival order among counted extracts,
  unless the legacy ledger holds it.
- A newer copy of an already processed extract (same branch, run and
  period) supersedes it: its rows leave the results, and the keys it claimed
  pass to the next extract in arrival order holding them, whose rows are
  then reported. Each withdrawn row is recorded with the extract that took over.
- An extract that shows up after later ones were processed takes the keys it
  holds; the rows of the extracts it displaces leave the results.
- No watermark: keys never expire from the ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bookroute.operators.conform import MAX_BROADCAST_FILES, attach_files, conform, sent_to_rows
from bookroute.operators.judge import ARRIVAL_ORDER, flag_filters
from bookroute.operators.routing import flag_routes, route_rows
from bookroute.schema import SNAPSHOT_FIELDS
from bookroute.sinks.store import Store
from bookroute.sources.extracts import counted_extracts, extract_layout, header_check
from bookroute.sources.rules import RuleLists

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("extract_id", T.LongType()),
        T.StructField("branch_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("file_date", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)
# State that is kept by month, so that a batch reads only the months of its extracts.
MONTHLY_STATE = {
    "candidates": "period date, BookingNo string, landed_at timestamp, extract_id long, run_id long, branch_id long",
    "claims": "period date, BookingNo string, run_id long, extract_id long, old_extract_id long",
    "kept": "extract_id long, row_no int, branch_id long, period date, BookingNo string",
}
FILE_COLUMNS = ("extract_id", "branch_id", "run_id", "run_date", "file_date", "landed_at", "header")


class ReportStream:
    """Incremental report routing over a folder of landed extract files."""

    def __init__(self, spark: SparkSession, store: Store, rules: RuleLists, legacy: DataFrame):
        self.spark = spark
        self.store = store
        self.rules = rules
        self.legacy = legacy
        self.area = None  # the landing area followed, known from ``start`` on

    # --- state tables ----------------------------------------------------------

    def _write(self, table: str, df: DataFrame, epoch: int) -> None:
        writer = df.write
        if table in MONTHLY_STATE:
            writer = df.drop("epoch").hint("rebalance", "period").write.partitionBy("period")
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(self.store.path("stream", table, f"epoch={epoch}"))

    def _read(self, table: str, before: int | None = None, upto: int | None = None, months: list | None = None) -> DataFrame | None:
        """A state table, of the epochs and ``months`` asked for; None if never written."""
        if not self.store.exists("stream", table):
            return None
        reader = self.spark.read
        if table in MONTHLY_STATE:
            reader = reader.schema(f"{MONTHLY_STATE[table]}, epoch long")
        df = reader.parquet(self.store.path("stream", table))
        if before is not None:
            df = df.where(F.col("epoch") < before)
        if upto is not None:
            df = df.where(F.col("epoch") <= upto)
        if months is not None:
            df = df.where(F.col("period").isin(months))
        return df

    def _files(self, before: int | None = None, upto: int | None = None) -> DataFrame:
        df = self._read("files", before=before, upto=upto)
        if df is None:
            return self.spark.createDataFrame([], T.StructType([*LANDING_SCHEMA.fields[:7], T.StructField("epoch", T.LongType())]))
        return df

    # --- one micro-batch -------------------------------------------------------------

    def process_batch(self, entries: DataFrame, epoch: int) -> None:
        """Process the extracts of these ``entries`` of the landing log."""
        e = F.lit(epoch).cast("long")
        self._write("files", entries.select(*FILE_COLUMNS).withColumn("epoch", e), epoch)
        seen = self._files(upto=epoch)
        files_now = counted_extracts(seen).join(seen.select("extract_id", "epoch"), "extract_id").persist()
        before = counted_extracts(self._files(before=epoch)).where("counted").select("extract_id")
        superseded = sent_to_rows(before.join(files_now.where(~F.col("counted")).select("extract_id"), "extract_id", "left_semi"))
        # All that follows concerns the months of the arriving extracts; copies share them.
        months = [r.period for r in files_now.where(F.col("epoch") == epoch).select("period").distinct().collect()]
        # Supersession is decided on the file list; a small check lets the
        # common batch skip the retraction work entirely.
        any_superseded = superseded.limit(1).count() > 0
        new_counted = files_now.where(F.col("counted") & (F.col("epoch") == epoch))

        rows = conform(self._rows(files_now.where(F.col("epoch") == epoch), entries), keep=("counted",))
        arrived = self.store.stage(flag_filters(rows, self.rules), f"stream-flagged-{epoch}")
        need = ~F.col("excluded") & ~F.col("denied") & (F.col("BookingNo") != "")
        # Copies that a newer one replaces at once are candidates too: for a while they held keys.
        found = arrived.where(need).select("period", "BookingNo", *ARRIVAL_ORDER, "run_id", "branch_id", "counted")
        self._write("candidates", found.drop("counted").withColumn("epoch", e), epoch)
        flagged, cand = arrived.where("counted").drop("counted"), found.where("counted").drop("counted")

        # Keys whose claim may change: this batch's candidates and the keys
        # claimed by extracts superseded in this batch.
        claims_before = self._claims(before=epoch, months=months)
        affected = cand.select("period", "BookingNo")
        if any_superseded:
            retracted = claims_before.join(superseded, "extract_id", "left_semi").select("period", "BookingNo")
            affected = affected.unionByName(retracted)
        affected = affected.distinct()
        new_claims = self._recompute_claims(affected, files_now, epoch, months)
        old = claims_before.join(affected, ["period", "BookingNo"], "left_semi").select(
            "period", "BookingNo", F.col("extract_id").alias("_old")
        )
        changed = new_claims.join(old, ["period", "BookingNo"], "left").where(
            ~F.equal_null(F.col("extract_id"), F.col("_old"))
        ).withColumnRenamed("_old", "old_extract_id")
        self._write("claims", changed.withColumn("epoch", e), epoch)
        changed = self._read("claims", months=months).where(F.col("epoch") == epoch).drop("epoch")

        # Rows kept in this batch: new extracts' survivors, plus rows of earlier
        # extracts that now hold a key passed on by a superseded copy.
        passing = flagged.where(~F.col("excluded") & ~F.col("denied"))
        kept = self._with_claimer(passing, changed).where(self._holds_key()).drop("_claimer")
        if any_superseded:
            moved = changed.join(sent_to_rows(new_counted.select("extract_id")), "extract_id", "left_anti").where(
                F.col("extract_id").isNotNull()
            )
            old_files = files_now.where("counted").join(moved.select("extract_id").distinct(), "extract_id", "left_semi")
            old_rows = flag_filters(conform(self._rows(old_files, None)), self.rules)
            kept_old = old_rows.join(
                moved.select("period", "BookingNo", "extract_id"), ["period", "BookingNo", "extract_id"], "left_semi"
            ).where(~F.col("excluded") & ~F.col("denied"))
            kept = kept.unionByName(kept_old)
        routed = flag_routes(kept.withColumn("outcome", F.lit("kept")), self.rules)
        self._write("out", route_rows(routed).withColumn("epoch", e), epoch)

        displaced = changed.where("old_extract_id IS NOT NULL").join(
            superseded.select(F.col("extract_id").alias("old_extract_id")), "old_extract_id", "left_anti"
        )
        # Totals and keys both start from the ids of these rows, which meet their claims once for them.
        kept = self.store.stage(kept.select("extract_id", "row_no", "branch_id", "period", "BookingNo"), f"stream-kept-{epoch}")
        delta = self._funnel_delta(flagged, kept, superseded if any_superseded else None, displaced, epoch, months)
        self._write("funnel", delta.withColumn("epoch", e), epoch)
        self._write("kept", kept.where(F.col("BookingNo") != "").withColumn("epoch", e), epoch)
        self._snapshot(files_now, epoch)
        self._record_withdrawals(files_now, epoch, months)
        files_now.unpersist()

    def _record_withdrawals(self, files_now: DataFrame, epoch: int, months: list) -> None:
        """Record the rows that extracts of this batch withdraw by replacing older copies.

        An extract holds keys from its own arrival to that of its next copy. So the
        holder of a key at any time is the earliest arrival among those alive then,
        whether the extracts in between came in one batch or in many."""
        copies = Window.partitionBy("branch_id", "run_id", "period").orderBy(*ARRIVAL_ORDER)
        arrival = F.struct(*ARRIVAL_ORDER)
        lives = files_now.withColumns({
            "born": arrival, "replaced": F.lead(arrival).over(copies), "replaced_in": F.lead("epoch").over(copies)})
        gone = lives.where(F.col("replaced_in") == epoch)
        rows = flag_filters(conform(self._rows(gone.drop("born", "replaced", "replaced_in"), None)), self.rules)
        kept = flag_routes(rows.where(~F.col("excluded") & ~F.col("denied")).withColumn("outcome", F.lit("kept")), self.rules)
        kept = kept.select("extract_id", "row_no", "period", "BookingNo", F.array_sort("routes").alias("routes")).join(
            gone.select("extract_id", "replaced"), "extract_id")
        keyed = F.col("BookingNo") != ""
        keys = kept.where(keyed).select("period", "BookingNo", "extract_id", "replaced").distinct()
        holders = self._read("candidates", upto=epoch, months=months).select("period", "BookingNo", F.col("extract_id").alias("holder")).join(
            sent_to_rows(lives.select(F.col("extract_id").alias("holder"), "born", F.col("replaced").alias("died"))), "holder")
        before = (F.col("born") < F.col("replaced")) & (F.col("died").isNull() | (F.col("died") >= F.col("replaced")))
        after = (F.col("born") <= F.col("replaced")) & (F.col("died").isNull() | (F.col("died") > F.col("replaced")))
        moved = keys.join(holders, ["period", "BookingNo"]).groupBy("period", "BookingNo", "extract_id").agg(
            F.min(F.when(before, F.col("born")))["extract_id"].alias("held_by"), F.min(F.when(after, F.col("born")))["extract_id"].alias("moved_to"))
        moved = moved.where(F.col("held_by") == F.col("extract_id")).join(
            self.legacy.select("period", "BookingNo"), ["period", "BookingNo"], "left_anti")
        columns = ["extract_id", "row_no", "period", "BookingNo", F.col("replaced.extract_id").alias("replaced_by"), "routes"]
        withdrawn = kept.where(keyed).join(moved, ["period", "BookingNo", "extract_id"]).select(*columns, "moved_to").unionByName(
            kept.where(~keyed).select(*columns, F.lit(None).cast("long").alias("moved_to")))
        self._write("withdrawn", withdrawn.withColumn("epoch", F.lit(epoch).cast("long")), epoch)

    @staticmethod
    def _with_claimer(rows: DataFrame, claims: DataFrame) -> DataFrame:
        """``rows`` with the extract that claims their key as ``_claimer``. Blank
        keys are never claimed and stay out of the join, which they would skew."""
        claimer = claims.select("period", "BookingNo", F.col("extract_id").alias("_claimer"))
        keyed = rows.where(F.col("BookingNo") != "").join(claimer, ["period", "BookingNo"], "left")
        return keyed.unionByName(rows.where(F.col("BookingNo") == "").withColumn("_claimer", F.lit(None).cast("long")))

    @staticmethod
    def _holds_key() -> Column:
        return (F.col("BookingNo") == "") | F.equal_null(F.col("_claimer"), F.col("extract_id"))

    def _rows(self, files: DataFrame, entries: DataFrame | None) -> DataFrame:
        """Data rows of ``files`` in the landing area, joined to their header layout.
        ``entries`` are the files' entries in its log, looked up there if None.

        Rows carry all cells, so they stay where they are read: however many extracts
        arrived, their layouts are small beside the rows and are sent to them."""
        if entries is None:
            entries = self.area.entries_of(files)
        return attach_files(self.area.rows_of(entries), extract_layout(files), files.count() <= MAX_BROADCAST_FILES)

    def _claims(self, before: int, months: list | None = None) -> DataFrame:
        """The effective claim per key: its latest claim row, if it names an extract."""
        rows = self._read("claims", before=before, months=months)
        if rows is None:
            schema = "period date, BookingNo string, run_id long, extract_id long, epoch long"
            return self.spark.createDataFrame([], schema)
        w = Window.partitionBy("period", "BookingNo").orderBy(F.desc("epoch"))
        latest = rows.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")
        return latest.where(F.col("extract_id").isNotNull())

    def _recompute_claims(self, affected: DataFrame, files_now: DataFrame, epoch: int, months: list) -> DataFrame:
        """Claims of the affected keys from all candidates of counted extracts
        and the legacy keys; a legacy key or no candidate gives a null claim."""
        # A key stands in most extracts of its month. Numbering the extracts, one row per
        # workbook, leaves a plain minimum, which reduces the candidates where they are read.
        places = files_now.where("counted").select(
            "extract_id", "run_id", F.row_number().over(Window.orderBy(*ARRIVAL_ORDER)).alias("place"))
        cand = self._read("candidates", upto=epoch, months=months).select("period", "BookingNo", "extract_id").join(
            sent_to_rows(places.select("extract_id", "place")), "extract_id")
        held = self.legacy.select("period", "BookingNo", F.lit(0).alias("place"))
        first = cand.select("period", "BookingNo", "place").unionByName(held).groupBy("period", "BookingNo").agg(
            F.min("place").alias("place"))
        return affected.join(first, ["period", "BookingNo"], "left").join(sent_to_rows(places), "place", "left").drop("place")

    def _funnel_delta(self, arrived: DataFrame, kept: DataFrame, superseded: DataFrame | None,
                      displaced: DataFrame, epoch: int, months: list) -> DataFrame:
        """Changes to the running funnel per (branch, period) made by this batch: arrived
        rows that pass the lists count as dropped by the ledger until they are kept."""
        o = F.when(F.col("excluded"), "status").when(F.col("denied"), "corporate").otherwise("ledger")
        parts = [
            arrived.select("branch_id", "period", o.alias("outcome"), F.lit(1).alias("d")),
            kept.select("branch_id", "period", F.lit("kept").alias("outcome"), F.lit(1).alias("d")),
            kept.select("branch_id", "period", F.lit("ledger").alias("outcome"), F.lit(-1).alias("d")),
        ]
        held = self._read("kept", before=epoch, months=months)
        if held is not None:
            # Rows of extracts whose key an earlier arrival took in this batch.
            lost = held.select("extract_id", "row_no", "branch_id", "period", "BookingNo").distinct().join(
                displaced.select("period", "BookingNo", F.col("old_extract_id").alias("extract_id")),
                ["period", "BookingNo", "extract_id"], "left_semi",
            )
            parts.append(lost.select("branch_id", "period", F.lit("kept").alias("outcome"), F.lit(-1).alias("d")))
            parts.append(lost.select("branch_id", "period", F.lit("ledger").alias("outcome"), F.lit(1).alias("d")))
        if superseded is not None:
            gone = self._superseded_outcomes(superseded, epoch, months)
            parts.append(gone.select("branch_id", "period", "outcome", F.lit(-1).alias("d")))
        allp = parts[0]
        for p in parts[1:]:
            allp = allp.unionByName(p)
        return allp.groupBy("branch_id", "period").agg(
            F.sum("d").alias("loaded"),
            *[F.sum(F.when(F.col("outcome") == k, F.col("d")).otherwise(0)).alias(n)
              for k, n in (("status", "dropped_status"), ("corporate", "dropped_corporate"),
                           ("ledger", "dropped_ledger"), ("kept", "survivors"))],
        )

    def _superseded_outcomes(self, superseded: DataFrame, epoch: int, months: list) -> DataFrame:
        """Outcomes of the rows of extracts superseded now, as they stood."""
        files = self._files(before=epoch).join(superseded, "extract_id", "left_semi")
        files = counted_extracts(files)
        rows = flag_filters(conform(self._rows(files, None)), self.rules)
        return self._with_claimer(rows, self._claims(before=epoch, months=months)).select(
            "branch_id", "period",
            F.when(F.col("excluded"), "status").when(F.col("denied"), "corporate")
            .when(self._holds_key(), "kept").otherwise("ledger").alias("outcome"),
        )

    def _snapshot(self, files_now: DataFrame, epoch: int) -> None:
        """Replace a branch's snapshot when a newer eligible extract arrives."""
        checks = header_check(files_now.select("extract_id", "header")).where("snapshot_ok").select("extract_id")
        eligible = files_now.where(F.col("period") == F.trunc("run_date", "month")).join(checks, "extract_id", "left_semi")
        order = F.struct("run_id", "landed_at", "extract_id")
        best = eligible.groupBy("branch_id").agg(F.max(order).alias("o"))
        state = self._read("snapshot_state", before=epoch)
        if state is not None:
            w = Window.partitionBy("branch_id").orderBy(F.desc("epoch"))
            cur = state.withColumn("_n", F.row_number().over(w)).where("_n = 1").select("branch_id", F.col("o").alias("_cur"))
            best = best.join(cur, "branch_id", "left").where(F.col("_cur").isNull() | (F.col("o") > F.col("_cur"))).drop("_cur")
        best = self.store.stage(best, f"stream-snapshot-{epoch}")
        self._write("snapshot_state", best.withColumn("epoch", F.lit(epoch).cast("long")), epoch)
        winners = best.select(F.col("o.extract_id").alias("extract_id"), "branch_id")
        files = files_now.join(winners.select("extract_id"), "extract_id", "left_semi")
        snap = conform(self._rows(files, None), SNAPSHOT_FIELDS).select("branch_id", "extract_id", "row_no", *SNAPSHOT_FIELDS)
        self._write("snapshot", snap.join(winners, ["extract_id", "branch_id"], "right").withColumn("epoch", F.lit(epoch).cast("long")), epoch)

    # --- the query ---------------------------------------------------------------------

    def start(self, area, checkpoint: str, files_per_batch: int | None = None):
        """Start the stream over a ``LandingArea`` and process what has landed
        (``availableNow``), in one batch unless a number of landings is given as
        ``files_per_batch``; returns the streaming query."""
        reader = self.spark.readStream.schema(area.log().schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)

        self.area = area
        return (
            reader.parquet(area.log_dir).writeStream.foreachBatch(lambda entries, epoch: self.process_batch(entries, int(epoch)))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )

    # --- results ---------------------------------------------------------------------

    def _live(self, df: DataFrame) -> DataFrame:
        counted = counted_extracts(self._files()).where("counted").select("extract_id")
        return df.join(sent_to_rows(counted), "extract_id", "left_semi")

    def report_rows(self) -> DataFrame:
        """Report rows as they stand: those whose extract still counts and holds
        their key, once each even if the key left the extract and came back."""
        out = self._live(self._read("out").drop("epoch"))
        key, row = ["period", "BookingNo"], ["extract_id", "row_no", "route"]
        claims = self._claims(before=1 << 62).select(*key, F.col("extract_id").alias("_claimer"))
        held = out.where(F.col("BookingNo") != "").join(claims, key).where(self._holds_key()).select(*out.columns)
        # A row has one key: naming it too finds repeats where the join has put them, without another shuffle.
        blank = out.where(F.col("BookingNo") == "")
        return held.dropDuplicates([*key, *row]).unionByName(blank.dropDuplicates(row))

    def ledger(self) -> DataFrame:
        held = self.legacy.select("period", "BookingNo", F.col("run_id").cast("long"), F.lit(None).cast("long").alias("extract_id"))
        claims = self._claims(before=1 << 62).select("period", "BookingNo", "run_id", "extract_id")
        return held.unionByName(self._live(claims))

    def withdrawals(self) -> DataFrame:
        """Rows withdrawn because a newer copy of their extract arrived: the copy, the
        reports they were in, and the extract that then held their key."""
        return self._read("withdrawn").drop("epoch")

    def funnel_totals(self) -> DataFrame:
        d = self._read("funnel")
        cols = ("loaded", "dropped_status", "dropped_corporate", "dropped_ledger", "survivors")
        live = counted_extracts(self._files()).where("counted").select("branch_id", "period").distinct()
        totals = d.groupBy("branch_id", "period").agg(*[F.sum(c).cast("long").alias(c) for c in cols])
        return live.join(totals, ["branch_id", "period"], "left").select(
            "branch_id", "period", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols]
        )

    def snapshot(self) -> DataFrame:
        s = self._read("snapshot")
        w = Window.partitionBy("branch_id").orderBy(F.desc("epoch"))
        latest = s.select("branch_id", "epoch").distinct().withColumn("_n", F.row_number().over(w)).where("_n = 1")
        return s.join(latest.select("branch_id", "epoch"), ["branch_id", "epoch"], "left_semi").where(
            F.col("row_no").isNotNull()
        ).select("branch_id", "extract_id", "row_no", *SNAPSHOT_FIELDS)
