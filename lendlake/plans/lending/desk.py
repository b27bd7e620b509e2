"""Loan request processing shared by batch and streaming jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from lendlake.errors import SourceChangedError
from lendlake.operators.admission import apply_loan_limit, validate_requests
from lendlake.operators.constraints import (
    ACCEPTED,
    filter_accepted,
    refused_rows,
    require_all_accepted,
)
from lendlake.operators.keys import assign_surrogate_keys
from lendlake.plans.side_by_side import run_concurrently
from lendlake.policy import LOAN_LIMIT
from lendlake.sources.database import Database
from lendlake.sources.journal import Journal
from lendlake.sources.output import OutputTable
from lendlake.sources.schemas import FEEDS, TABLES
from lendlake.sources.scratch import Scratch

# Common schema for stored requests from any source. The fee is null unless one was quoted.
_REQUEST_SCHEMA = StructType(
    [*FEEDS["loan_requests"], StructField("fee_per_day", IntegerType())]
)


class LoanRequestProcessor:
    """Evaluates batches of requests and maintains these tables in its output folder:

    - ``loan_decisions``: one row per request, with its ``status`` and, if accepted, ``loan_id``
    - ``book_loans``: a working copy of the source loans, plus the accepted ones
    - ``quarantine/loan_requests``: rejected requests
    - ``loan_tally``: loan counts per member, so the source loans are aggregated only once

    Reopening an existing folder verifies that the source loans still match the saved counts.
    """

    def __init__(self, db: Database, folder: str, limit: int = LOAN_LIMIT):
        self._db = db
        self._folder = folder
        self._limit = limit
        self.decisions = Journal(db.spark, f"{folder}/loan_decisions")
        self.quarantine = OutputTable(db.spark, f"{folder}/quarantine/loan_requests")
        self._tally = OutputTable(db.spark, f"{folder}/loan_tally")
        if self._tally.exists:
            self._require_same_loans()

    @property
    def loans(self) -> OutputTable:
        return self._db.working_copy("book_loans", self._folder)

    def submit(
        self, requests: DataFrame, strict: bool = False, db: Database | None = None
    ) -> None:
        """Evaluate requests in ``request_id`` order, skipping any that were already processed.

        With ``strict``, any rejection fails the call before the batch is written. Copies and
        members are looked up in ``db``, which defaults to the processor's database.
        """
        self._carry_out_decisions()
        new_requests = self.decisions.unrecorded(
            requests.to(_REQUEST_SCHEMA).distinct(), "request_id"
        )
        if self.decisions.exists and new_requests.isEmpty():
            return
        with Scratch(self._db.spark) as scratch:
            if self._tally.exists:
                loan_counts = self._tally.read()
            else:
                loan_counts = scratch.save(_tally(self._db["book_loans"]))
            decisions = self._judge(new_requests, loan_counts, db or self._db, scratch)
            if strict:
                require_all_accepted(decisions)
            self._tally.append(loan_counts, batch="stored-loans")
            loans = assign_surrogate_keys(
                filter_accepted(decisions), loan_counts, "loan_id", "request_id"
            )
            self.decisions.record(
                loans.unionByName(refused_rows(decisions), allowMissingColumns=True)
            )
        self._carry_out_decisions()

    def _require_same_loans(self) -> None:
        """Raise if the source loans changed, which risks stale counts and loan ID collisions."""
        baseline = self._tally.read_batch("stored-loans")
        expected_count, max_id = baseline.agg(
            F.zeroifnull(F.sum("loans_held")), F.max("loan_id")
        ).first()
        loans = self._db["book_loans"].select(*TABLES["book_loans"].schema.names)
        in_baseline = F.coalesce(F.col("loan_id") <= max_id, F.lit(False))
        unexpected_loans = loans.filter(~in_baseline)
        if self.decisions.exists:
            unexpected_loans = unexpected_loans.subtract(
                _extract_new_loans(self.decisions.read())
            )
        if (
            loans.filter(in_baseline).count() != expected_count
            or not unexpected_loans.isEmpty()
        ):
            raise SourceChangedError(
                f"{self._folder} was opened on other loans; use a new folder"
            )

    def _judge(
        self,
        requests: DataFrame,
        loan_counts: DataFrame,
        db: Database,
        scratch: Scratch,
    ) -> DataFrame:
        copies, users = db["book_instances"], db["users"]
        validated = scratch.save(validate_requests(requests, copies, users))
        member_totals = (
            loan_counts.join(
                validated.select("user_id").distinct(), "user_id", "left_semi"
            )
            .groupBy("user_id")
            .agg(F.sum("loans_held").alias("loans_held"))
        )
        decisions = apply_loan_limit(validated, member_totals, self._limit)
        status = F.coalesce("fault", F.lit(ACCEPTED))
        return scratch.save(decisions.withColumn("status", status).drop("fault"))

    def _carry_out_decisions(self) -> None:
        if not self.decisions.exists:
            return
        targets = [
            (self.loans, _extract_new_loans),
            (self._tally, lambda decisions: _tally(_extract_new_loans(decisions))),
            (
                self.quarantine,
                lambda decisions: refused_rows(decisions).drop("loan_id"),
            ),
        ]
        run_concurrently(
            self._db.spark, lambda target: self.decisions.forward(*target), targets
        )


def _extract_new_loans(decisions: DataFrame) -> DataFrame:
    return filter_accepted(decisions).select(*TABLES["book_loans"].schema.names)


def _tally(loans: DataFrame) -> DataFrame:
    """Return the loan count and maximum ``loan_id`` per ``user_id``, including the null group."""
    return loans.groupBy("user_id").agg(
        F.count("*").alias("loans_held"), F.max("loan_id").alias("loan_id")
    )
