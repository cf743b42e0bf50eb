"""The registered reports: name, source group, target table, the tables each reads, and its builder.

Registry order is load order. A report's source group is the text before the first '_' of its name;
its target table is ``tableau_`` plus the name.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shoplens.plans import daily_output, order_status
from shoplens.sources.tables import MissingTableError, TableSource

TARGET_PREFIX = "tableau_"

# Reports worked on at the same time. A report's stages wait for their last tasks and leave cores idle meanwhile,
# which the other reports use.
AT_ONCE = 3

Outcome = TypeVar("Outcome")


@dataclass(frozen=True)
class Report:
    name: str
    tables: tuple[str, ...]
    build: Callable[..., DataFrame]
    description: str
    #: The column that names the order in the report, and in each table whose rows belong to one order.
    order_column: str | None = None
    order_keys: Mapping[str, str] = field(default_factory=dict)

    @property
    def group(self) -> str:
        return self.name.split("_", 1)[0].lower()

    @property
    def source_type(self) -> str:
        return self.name.split("_", 1)[0].upper()

    @property
    def target(self) -> str:
        return TARGET_PREFIX + self.name

    def run(self, source: TableSource, ordered: bool = True, as_of: dt.datetime | None = None) -> DataFrame:
        """The report's DataFrame; raises ``MissingTableError`` when a table it reads is absent.

        ``as_of`` is the time that a report over recent orders looks back from (default: now).

        ``ordered=False`` gives the same rows without the report's final sort, where row order does
        not matter (a table written by a load): a global sort costs a sampling job and a full
        range shuffle of the report.
        """
        for t in self.tables:
            if not source.exists(t):
                raise MissingTableError(t)
        return self.build(source, ordered=ordered, as_of=as_of)


def _r(fn, *options: str) -> Callable[..., DataFrame]:
    """A builder that hands ``fn`` those of a run's options that it takes."""
    return lambda src, **given: fn(src.spark, src, **{name: given[name] for name in options})


REPORTS: tuple[Report, ...] = (
    Report("mes_order_status", ("work_orders",),
           _r(order_status.report_order_status), "work order status"),
    Report("mes_daily_output", ("work_orders", "router_steps", "operations", "step_records", "defect_records",
                                "batch_records"),
           _r(daily_output.report_daily_output), "daily output per routing step", "order_no",
           {"work_orders": "manufacturing_od", "router_steps": "router", "step_records": "run_card",
            "defect_records": "run_card", "batch_records": "run_card"}),
)


def report(name: str) -> Report:
    for r in REPORTS:
        if r.name == name:
            return r
    raise KeyError(f"unknown report {name!r}")


def for_each(spark: SparkSession, reports: Sequence[Report], work: Callable[[Report], Outcome]) -> list[Outcome]:
    """What ``work`` returns for each report, in the order of ``reports``; up to ``AT_ONCE`` run at the same time."""
    with ThreadPoolExecutor(AT_ONCE) as pool:
        # wrapped one by one: each run needs its own copy of the caller's Spark properties
        runs = [pool.submit(inheritable_thread_target(spark)(work), r) for r in reports]
    return [run.result() for run in runs]


def group_reports(group: str) -> list[Report]:
    return [r for r in REPORTS if r.name.startswith(group.lower() + "_")]


def source_tables() -> dict[str, tuple[str, ...]]:
    return {r.name: r.tables for r in REPORTS}
