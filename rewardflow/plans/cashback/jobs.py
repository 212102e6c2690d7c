"""Cashback jobs over a folder of input tables: each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardflow.plans.cashback import bookings, outcomes, pricing, replay
from rewardflow.plans.cashback.requests import classified_requests, screen_requests
from rewardflow.plans.cashback.rules import DEFAULT_AS_OF, DEFAULT_RULES, CashbackRules, Dictionaries
from rewardflow.operators.relational import first_per_key
from rewardflow.session import checkpointed, scratch_path
from rewardflow.sources.storage import is_committed
from rewardflow.sources.tables import Tables


class CashbackInputs:
    """The four cashback inputs plus the derived frames most jobs share."""

    def __init__(self, spark: SparkSession, tables_dir: str, rules: CashbackRules = DEFAULT_RULES, requests: DataFrame | None = None,
                 ledger: DataFrame | None = None, prior: DataFrame | None = None, totals: DataFrame | None = None,
                 bonus: DataFrame | None = None, stored_ledger: DataFrame | None = None):
        """``stored_ledger`` is the ledger before the first batch, when ``ledger`` has rows of earlier batches too.

        Reversals are quarantined for what their originals in it look like, so that a batch cut in parts is
        booked like the whole.
        """
        t = Tables(spark, tables_dir)
        self.spark = spark
        self.rules = rules
        self.requests = t.cashback_requests if requests is None else requests
        self.ledger = t.cashback_ledger if ledger is None else ledger
        self.stored_ledger = self.ledger if stored_ledger is None else stored_ledger
        self.indicators = t.loyalty_indicators
        self.dicts = Dictionaries(t.lookup_dict)
        self.prior = prior
        self.totals = totals
        self.bonus = bonus
        self._frozen: dict[str, DataFrame] | None = None

    def freeze(self) -> "CashbackInputs":
        """Checkpoint the batch-sized intermediates once, so multi-step bookings reuse them.

        The request batch is small next to the ledger. Its classification, profile, retries and
        rejects feed every later step; checkpointing them to the shared checkpoint folder means
        each is computed once and later stages (and retries after a lost executor) start from
        the written copy instead of the whole lineage.
        """
        self._frozen = {}
        for name in ("classified", "profile", "retries", "rejects"):
            self._frozen[name] = checkpointed(getattr(self, name)())
        return self

    def _get(self, name: str, build) -> DataFrame:
        if self._frozen is not None and name in self._frozen:
            return self._frozen[name]
        return build()

    def classified(self) -> DataFrame:
        return self._get("classified", lambda: classified_requests(self.requests, self.dicts, self.rules))

    def latest(self) -> DataFrame:
        return pricing.latest_loyalty_indicator(self.indicators)

    def profile(self) -> DataFrame:
        return self._get(
            "profile", lambda: pricing.with_bonus(pricing.rule_profile(self.classified(), self.latest(), self.dicts, self.rules), self.bonus)
        )

    def usage(self, as_of: date) -> DataFrame:
        return pricing.usage_totals(self.ledger, self.dicts, as_of, self.rules)

    def allowance(self, as_of: date) -> DataFrame:
        profile = self.profile()
        clients = profile.where(F.col("client_code").isNotNull()).select("client_code")
        usage = pricing.usage_totals(self.ledger, self.dicts, as_of, self.rules, clients)
        return pricing.allowance(profile, usage, self.rules)

    def retries(self) -> DataFrame:
        return self._get("retries", lambda: bookings.detect_retries(self.classified(), self.ledger, self.rules, self.prior))

    def rejects(self) -> DataFrame:
        return self._get("rejects", lambda: bookings.reject_requests(self.classified(), self.latest(), self.stored_ledger, self.rules))

    def new_reversals(self) -> DataFrame:
        reqs = self.classified().where(F.col("route") == "reverse")
        return reqs.join(self.retries().select("request_id"), "request_id", "left_anti")

    def booking_ids(self) -> DataFrame:
        """Posts and reversals to book: not retries and not quarantined."""
        ids = self.classified().where(F.col("route").isin("post", "reverse")).select("request_id")
        return ids.join(self.retries().select("request_id"), "request_id", "left_anti").join(
            self.rejects().select("request_id"), "request_id", "left_anti"
        )

    def replayed(self) -> DataFrame:
        """Fold output: appended rows (with request and order) and balance probes."""
        retry_ids = self.retries().select("request_id").join(self.rejects().select("request_id"), "request_id", "left_anti")
        events = replay.fold_events(
            self.classified(), self.profile(), self.booking_ids(), retry_ids, self.ledger, self.dicts, self.rules
        )
        if self._frozen is not None:
            events = checkpointed(events)
        if self.totals is not None:
            totals = self.totals
        else:
            clients = events.where(F.col("g_client").isNotNull()).select(F.col("g_client").alias("client_code"))
            totals = replay.ledger_totals(self.ledger, self.dicts, self.rules, clients)
        return replay.run_fold(events.unionByName(replay.seed_events_from_totals(totals, events)), self.rules)

    def quotes(self, as_of: date) -> DataFrame:
        rows = self.allowance(as_of).where(F.col("route") == "quote")
        return pricing.priced(rows, self.rules, posting=False)


def request_screening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flags per request: unknown partner, denied card product or merchant category, unreadable parameters."""
    c = CashbackInputs(spark, tables_dir)
    return screen_requests(c.requests, c.dicts).select(
        "request_id", "unknown_partner", "denied_product", "denied_mcc", "bad_params", "denied"
    )


def request_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route per request: denied, ignored, quote, post or reverse."""
    return CashbackInputs(spark, tables_dir).classified().select("request_id", "route")


def latest_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's newest loyalty snapshot rows."""
    return CashbackInputs(spark, tables_dir).latest()


def usage_report(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Per client: month totals per programme bucket, lifetime and today's capped-partner totals."""
    return CashbackInputs(spark, tables_dir).usage(as_of).select("client_code", *pricing.USAGE_COLUMNS)


def rule_profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Programme, rates and limits per priceable request and snapshot."""
    return CashbackInputs(spark, tables_dir).profile().select(*pricing.PROFILE_COLUMNS)


def allowance_report(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Used amount, capped-partner daily remainder and stop switch, and headroom per priced request."""
    return CashbackInputs(spark, tables_dir).allowance(as_of).select(*pricing.ALLOWANCE_COLUMNS)


def quote_report(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Cashback amount, reported percentage and outcome of every quote request."""
    return CashbackInputs(spark, tables_dir).quotes(as_of).select(*pricing.QUOTE_COLUMNS)


def retry_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post and reversal requests already booked, with where the earlier booking was found."""
    return CashbackInputs(spark, tables_dir).retries()


def request_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests quarantined instead of booked, with the reason."""
    return CashbackInputs(spark, tables_dir).rejects()


def reversal_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative ledger rows for new reversal requests against their stored in-app originals."""
    c = CashbackInputs(spark, tables_dir)
    return bookings.reversal_rows(c.new_reversals(), c.ledger, c.rules).drop("request_id")


def quote_replies(spark: SparkSession, tables_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """The reply object of every denied and quoted request."""
    c = CashbackInputs(spark, tables_dir)
    return bookings.quote_replies(c.classified(), c.quotes(as_of), c.rules)


def post_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows appended by booking the batch's posts and reversals in arrival order."""
    return replay.appended_ledger_rows(CashbackInputs(spark, tables_dir).freeze().replayed())


class BookingRun:
    """One booking run over a request batch: replay, outcomes and replies, sharing one fold."""

    def __init__(self, inputs: CashbackInputs, as_of: date = DEFAULT_AS_OF):
        self.c = inputs.freeze()
        self.fold = checkpointed(self.c.replayed())
        self.booked = replay.booked_rows(self.fold)
        self.matches = outcomes.retry_matches(self.c.classified(), self.c.retries(), self.c.ledger, self.booked, self.c.rules)
        self.quotes = self.c.quotes(as_of)

    def appended(self) -> DataFrame:
        return self.booked.select(*replay.LEDGER_NAMES)

    def outcomes(self) -> DataFrame:
        c = self.c
        return outcomes.request_outcomes(c.classified(), c.rejects(), c.retries(), self.quotes, self.booked, self.matches)

    def replies(self) -> DataFrame:
        c = self.c
        return outcomes.booking_replies(self.outcomes(), c.classified(), c.profile(), self.fold, self.matches, c.rules)


def post_job_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and cashback amount of every request after a booking run."""
    return BookingRun(CashbackInputs(spark, tables_dir)).outcomes()


def post_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies to posted, reversed and retried requests with balances right after each."""
    return BookingRun(CashbackInputs(spark, tables_dir)).replies()


def run_booking(spark: SparkSession, tables_dir: str, out_root: str, rules: CashbackRules = DEFAULT_RULES) -> DataFrame:
    """The booking job: book a request batch and answer every request, safely restartable.

    Writes under ``out_root``: ``ledger_added`` (only the rows this run books; the new ledger
    version is the ledger that was read plus these files, see ``ledger_after``, so no existing
    file is copied or overwritten), ``rejects`` (quarantined requests with their reason),
    ``replies`` (one JSON reply per request) and finally ``outcomes``. A run whose ``outcomes``
    were committed is not booked again: a restart returns the stored outcomes.
    """
    root = out_root.rstrip("/")
    if is_committed(spark, f"{root}/outcomes"):
        return spark.read.parquet(f"{root}/outcomes")
    run = BookingRun(CashbackInputs(spark, tables_dir, rules))
    c = run.c
    run.appended().write.mode("overwrite").parquet(f"{root}/ledger_added")
    c.rejects().join(c.classified().select("request_id", *[n for n in c.requests.columns if n != "request_id"]), "request_id").write.mode(
        "overwrite"
    ).parquet(f"{root}/rejects")
    outcomes_df = checkpointed(run.outcomes())
    booked_replies = run.replies().select("request_id", "reply_json")
    quoted = bookings.quote_replies(c.classified(), run.quotes, rules).join(
        outcomes_df.where(F.col("status").isin("denied", "quoted")).select("request_id"), "request_id", "left_semi"
    )
    quoted = first_per_key(quoted, ["request_id"], [F.col("amount")]).select("request_id", "reply_json")
    others = outcomes_df.where(F.col("status").isin("ignored", "rejected", "not found")).select(
        "request_id", bookings.reply_json(F.col("cashback_amount"), F.lit(None), F.col("status"), F.lit(None), F.lit(None)).alias("reply_json")
    )
    booked_replies.unionByName(quoted).unionByName(others).write.mode("overwrite").parquet(f"{root}/replies")
    outcomes_df.write.mode("overwrite").parquet(f"{root}/outcomes")
    return spark.read.parquet(f"{root}/outcomes")


def ledger_after(spark: SparkSession, tables_dir: str, out_root: str) -> DataFrame:
    """The ledger version a committed booking run produced: the ledger it read plus the rows it added."""
    base = Tables(spark, tables_dir).cashback_ledger
    return base.unionByName(spark.read.schema(base.schema).parquet(f"{out_root.rstrip('/')}/ledger_added"))


def post_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The booking job end to end, writing into a fresh run folder under the checkpoint root."""
    return run_booking(spark, tables_dir, scratch_path(spark, "cashback-booking"))


def client_statement(ledger: DataFrame, rules: CashbackRules = DEFAULT_RULES) -> DataFrame:
    """Per client, month and channel: live cashback, rows and reversals (for statements and reconciliation)."""
    live = ledger.where(F.col("client_code").isNotNull() & pricing.is_live(rules))
    return live.groupBy("client_code", F.trunc(F.to_date("txn_ts"), "month").alias("month"), "channel").agg(
        F.sum("cashback").cast("decimal(31,4)").alias("cashback"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("is_return") == 1).alias("reversals"),
    )


def cashback_client_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly statement per client and channel over the ledger after booking the request batch."""
    c = CashbackInputs(spark, tables_dir)
    return client_statement(c.ledger.unionByName(post_replay(spark, tables_dir)), c.rules)
