"""The cleaned core tables of one source directory, derived lazily.

Each property is a DataFrame plan over the raw inputs; only :meth:`Derived.pin`
runs jobs, to materialise tables that a plan reads from many branches.
Analyses that only need cleaned rows read these plans; the ingest jobs in
:mod:`parcelmark.plans.ingest` add guardrails and writes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from parcelmark.operators import checks, scoring, timeseries
from parcelmark.operators.timeseries import BASKET
from parcelmark.plans import ingest
from parcelmark.session import shared_root
from parcelmark.sources.tables import RawTables


class Derived:
    """Prices, companies, returns, sales and lineage of one source directory, and its quality run."""

    def __init__(self, spark: SparkSession, source_dir: str, basket: Sequence[str] = BASKET,
                 data_source: str = "real"):
        self.spark = spark
        self.raw = RawTables(spark, source_dir)
        self.basket = tuple(basket)
        self.data_source = data_source
        self._pinned: set[str] = set()

    @cached_property
    def prices(self) -> DataFrame:
        return ingest.prices_frame(self.raw.price_bars)

    @cached_property
    def companies(self) -> DataFrame:
        return ingest.companies_frame(self.raw.issuers, self.prices)

    @cached_property
    def returns(self) -> DataFrame:
        return ingest.returns_frame(self.prices)

    @cached_property
    def sales(self) -> DataFrame:
        return ingest.sales_frame(self.raw.numbered_sales)

    @cached_property
    def lineage(self) -> DataFrame:
        return ingest.sales_lineage(self.raw.rolling_sales, self.sales)

    @cached_property
    def meta(self) -> DataFrame:
        return ingest.pipeline_meta(self.lineage, self.data_source)

    @cached_property
    def relative_volume(self) -> DataFrame:
        return timeseries.relative_volume(self.prices)

    @cached_property
    def leave_one_out(self) -> DataFrame:
        return timeseries.leave_one_out_mean(self.returns)

    def pin(self, *names: str) -> "Derived":
        """Materialise the named tables once in the shared checkpoint folder.

        Plans that read a table from many branches (the sixteen checks of a
        run, or sales joined to its own flags) then scan the stored rows
        instead of re-deriving them in every branch; the checkpoint also
        cuts their lineage, so a lost executor recomputes from storage.
        """
        shared_root(self.spark)
        for name in names or ("prices", "companies", "returns", "sales", "meta"):
            if name not in self._pinned:
                self.__dict__[name] = getattr(self, name).checkpoint(eager=True)
                self._pinned.add(name)
        return self

    def snapshot(self) -> dict[str, DataFrame]:
        return {"companies": self.companies, "daily_prices": self.prices,
                "daily_returns": self.returns, "nyc_property_sales": self.sales,
                "pipeline_meta": self.meta}

    def run(self, only: Sequence[Callable[[], checks.CheckOutcome]] | None = None
            ) -> scoring.QualityRun:
        """The quality run of this snapshot as the empty history would store it (run 1).

        ``only`` restricts it to the checks a query reads, which are then
        the only ones computed.
        """
        if only is None:
            self.pin()
        chosen = only if only is not None else checks.standard_checks(self.snapshot())
        return scoring.evaluate(self.spark, chosen, self.meta)

    def return_flags_run(self) -> scoring.QualityRun:
        return self.run([lambda: checks.check_return_outliers(self.returns)])

    def psf_flags_run(self) -> scoring.QualityRun:
        self.pin("sales")
        return self.run([lambda: checks.check_psf_outliers(self.sales)])

    @cached_property
    def clean_sales(self) -> DataFrame:
        run = self.psf_flags_run()
        return scoring.analysis_ready(self.sales, run.exceptions, run.id_frame)
