"""The three balance sources: staged deposits, loan sheets and the loan extract."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.functions.dates import in_month
from ledgerstar.operators.frames import union_by_name
from ledgerstar.runtime.scratch import materialize
from ledgerstar.sources import loan_csv, sheets
from ledgerstar.sources.records import union_loan_sources, from_deposits
from ledgerstar.sources.tables import read_table


@dataclass(frozen=True)
class BalanceSources:
    """Staged deposits, loan sheet rows and loan extract lines, regardless of where they are stored.

    Sheets are used only for ``sheet_years``; later loans come from the extract.
    """

    staging: DataFrame
    sheet_rows: DataFrame
    csv_lines: DataFrame
    sheet_years: tuple[int, ...] = sheets.CLOSED_YEARS
    parsed_loans: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> BalanceSources:
        """Read the source tables from ``data_dir``."""
        table_names = ("staging_deposits", "loan_sheet_rows", "loan_csv_lines")
        return cls(*(read_table(spark, data_dir, name) for name in table_names))

    def parsed(self) -> BalanceSources:
        """Return a copy with the loans parsed and materialized, so subsequent jobs can reuse them."""
        return replace(self, parsed_loans=self.loans(reused=True))

    def loans(self, reused: bool = False, mark_irregular: bool = False) -> DataFrame:
        """Return raw loan records. If ``reused``, materialize them in a scratch table to avoid reparsing.

        With ``mark_irregular``, ``hoja_irregular`` is true for records from sheets with a nonstandard layout.
        """
        if self.parsed_loans is not None and not mark_irregular:
            return self.parsed_loans
        loans_df = union_loan_sources(
            sheets.parse_loan_records(
                self.sheet_rows, self.sheet_years, mark_irregular=mark_irregular
            ),
            loan_csv.filter_well_formed(loan_csv.parse_lines(self.csv_lines)),
        )
        return materialize(loans_df, "loans") if reused else loans_df

    def records(self, reused: bool = False, mark_irregular: bool = False) -> DataFrame:
        """Return the union of raw records from all three sources. See ``loans`` for the options."""
        return union_by_name(
            from_deposits(self.staging), self.loans(reused, mark_irregular)
        )

    def records_of(self, month: str) -> DataFrame:
        """Return the raw records for one ``yyyy-MM`` month, materialized in a scratch table."""
        return materialize(
            self.records().filter(in_month("fecha_corte", month)), "month"
        )

    def irregular_sheets(self) -> DataFrame:
        """Report which loan sheets have a nonstandard layout and how they differ."""
        return sheets.build_layout_report(
            sheets.filter_loan_sheets(self.sheet_rows, self.sheet_years)
        ).filter("resultado != 'OK'")
