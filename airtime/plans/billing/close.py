"""Orchestrate the month-end close: run the billing jobs in order, resuming earlier attempts."""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime import settings
from airtime.functions.times import normalize_months
from airtime.operators.ranking import sort_rows
from airtime.plans.billing.archive import billing_archive_load
from airtime.plans.billing.encodings import billing_encodings_rebuild
from airtime.plans.crm.sync import crm_dimension_sync
from airtime.plans.invoicing.lines import (
    encoder_invoice_run,
    monthly_invoice_run,
    weekly_invoice_run,
)
from airtime.plans.invoicing.opportunities import (
    OpportunityDefaults,
    approved_invoice_posting,
)
from airtime.plans.invoicing.review import review_task_sync
from airtime.plans.invoicing.usage import InvoicePolicy
from airtime.session import resolve_output_dir
from airtime.sources.delivery import Sender
from airtime.sources.journal import Journal

log = logging.getLogger(__name__)

LOG_SCHEMA = "close string, stage_no int, stage string, attempt int, row_count bigint"

# A callable that runs one stage and returns its persisted output.
Stage = Callable[[], DataFrame]


@dataclass(frozen=True)
class Stages:
    """Flags that enable each stage of the close. Field order defines execution order."""

    crm_dimension_sync: bool = True
    billing_encodings_rebuild: bool = True
    billing_archive_load: bool = True
    encoder_invoice_run: bool = True
    weekly_invoice_run: bool = True
    monthly_invoice_run: bool = True
    review_task_sync: bool = True
    approved_invoice_posting: bool = True


class CloseLog:
    """Persistent run log for one close, keyed by its months, run date and dry-run mode."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        months: Sequence[str] | None,
        run_date: date,
        is_dry: bool,
    ):
        months_label = "all months" if months is None else " ".join(months)
        self._close = (
            f"{'dry run' if is_dry else 'close'} of {months_label} on {run_date}"
        )
        self._journal = Journal(spark, f"{output_dir}/log")
        prior_entries = [
            entry for entry in self._journal.entries() if entry["close"] == self._close
        ]
        self._completed = {entry.get("stage") for entry in prior_entries}
        self._attempt = (
            max((entry["attempt"] for entry in prior_entries), default=0) + 1
        )

    def will_have(self, flags: object) -> set[str]:
        """Return the names of the stages that are already completed or enabled in `flags`."""
        return self._completed | {
            stage for stage, enabled in vars(flags).items() if enabled
        }

    def run(
        self, flags: object, jobs: Mapping[str, Stage], stop_after: int | str | None
    ) -> None:
        """Run and log each enabled, incomplete stage, up to and including `stop_after`."""
        base_entry = {"close": self._close, "attempt": self._attempt}
        self._journal.add(base_entry)
        for stage_no, (stage, enabled) in enumerate(vars(flags).items(), start=1):
            if enabled and stage not in self._completed:
                row_count = jobs[stage]().count()
                self._journal.add(
                    base_entry
                    | {"stage_no": stage_no, "stage": stage, "row_count": row_count}
                )
                log.info("stage %d, %s: %d rows", stage_no, stage, row_count)
            if stop_after in (stage_no, stage):
                break

    def read(self) -> DataFrame:
        """Return the completed stages in order, with their attempt number and output row count."""
        entries = self._journal.read(LOG_SCHEMA).filter(F.col("close") == self._close)
        return sort_rows(entries.dropna(subset=["stage"]).drop("close"), ["stage_no"])


def build_shared_stages(
    spark: SparkSession,
    source: str,
    output_dir: str,
    months: Sequence[str] | None,
    policy: InvoicePolicy,
    planned_stages: Collection[str],
) -> dict[str, Stage]:
    """Build the stages common to every close: matching, archiving and the three invoice runs."""
    rebuild_stage = billing_encodings_rebuild.__name__
    encodings_dir = (
        f"{output_dir}/{rebuild_stage}" if rebuild_stage in planned_stages else None
    )
    invoice_jobs = (encoder_invoice_run, weekly_invoice_run, monthly_invoice_run)
    job_options = {
        billing_encodings_rebuild: {},
        billing_archive_load: {
            "months": months,
            "restate": (),
            "encodings": encodings_dir,
        },
        **dict.fromkeys(invoice_jobs, {"months": months, "policy": policy}),
    }
    return _jobs_to_stages(spark, source, output_dir, job_options)


def close_billing(
    spark: SparkSession,
    source: str,
    *,
    target: str,
    months: Sequence[str] | None = None,
    policy: InvoicePolicy = InvoicePolicy(),
    stages: Stages = Stages(),
    stop_after: int | None = None,
    defaults: OpportunityDefaults = OpportunityDefaults(),
    sender: Sender | None = None,
) -> DataFrame:
    """Run one attempt at closing `months`, or all months, and return the log of completed stages.

    Each stage writes its tables to `<target>/<stage>` and is then recorded in the log. Stages
    completed by an earlier attempt with the same months and run date are skipped. Without a
    `sender` this is a dry run: nothing is posted, and it does not count towards a real close.
    """
    months = None if months is None else normalize_months(months)
    close_log = CloseLog(spark, target, months, policy.run_date, is_dry=sender is None)
    common_options = {"months": months, "policy": policy}
    job_options = {
        crm_dimension_sync: {},
        review_task_sync: common_options,
        approved_invoice_posting: {
            **common_options,
            "defaults": defaults,
            "sender": sender,
        },
    }
    jobs = build_shared_stages(
        spark, source, target, months, policy, close_log.will_have(stages)
    )
    close_log.run(
        stages, jobs | _jobs_to_stages(spark, source, target, job_options), stop_after
    )
    return close_log.read()


def month_end_billing_run(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    months: Sequence[str] | None = None,
    run_date: date = settings.RUN_DATE,
    stages: Stages = Stages(),
    pause_after: int = 3,
) -> DataFrame:
    """Dry-run the close in two attempts: prepare the data, stop, then resume with invoicing.

    Nothing is sent to the CRM; call `close_billing` with a sender to do that.
    """
    run_attempt = partial(
        close_billing,
        spark,
        source,
        target=resolve_output_dir(spark, target, "billing-close"),
        months=months,
        policy=InvoicePolicy(run_date),
        stages=stages,
    )
    run_attempt(stop_after=pause_after)
    return run_attempt()


def _jobs_to_stages(
    spark: SparkSession,
    source: str,
    output_dir: str,
    job_options: Mapping[Callable, Mapping],
) -> dict[str, Stage]:
    """Bind each job to its options, with `<output_dir>/<job name>` as its target."""
    return {
        job.__name__: partial(
            job, spark, source, target=f"{output_dir}/{job.__name__}", **kwargs
        )
        for job, kwargs in job_options.items()
    }
