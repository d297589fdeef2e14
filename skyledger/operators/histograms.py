"""Compute histograms and density curves for distribution charts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from skyledger.functions.literals import number, quoted, text
from skyledger.operators.columns import stack_columns, with_finite_values
from skyledger.operators.profiling import basic_statistics
from skyledger.operators.summaries import summarise
from skyledger.settings import require_positive

DENSITY_POINTS = 200

# At this resolution, replacing values with their cell mean changes the density by less than 0.1% of its peak.
_CELLS_PER_BANDWIDTH = 32

# Beyond this many bandwidths the kernel is below 1e-21 of its peak.
_KERNEL_RADIUS = 10


@dataclass(frozen=True)
class Distributions:
    """Numeric columns with precomputed summary statistics. Each chart requires one additional scan."""

    df: DataFrame
    _statistics: Sequence[Row]

    @classmethod
    def scan(cls, df: DataFrame, columns: Sequence[str]) -> Distributions:
        """Compute summary statistics for the columns, ignoring nulls, NaN and infinities."""
        return cls(
            with_finite_values(df, columns), basic_statistics(df, columns).collect()
        )

    def histograms(self, bins: int) -> DataFrame:
        """Count values in equal-width bins from min to max, keeping empty bins. The last bin includes its upper edge.

        A constant column uses a range of width 1 centred on its value. A column with no values produces no rows.
        """
        require_positive("bins", bins)
        margin = "IF(min_value = max_value, 0.5D, 0D)"
        low = f"(min_value - {margin})"
        span = f"((max_value + {margin}) - (min_value - {margin}))"
        bin_no = f"int(least(floor(try_divide(value - {low}, {span}) * {bins}), {bins - 1})) AS bin_no"
        binned_df = self._values().selectExpr("position", bin_no, "1L AS hits")
        all_bins_df = self._grid(bins).selectExpr(
            "position", "step AS bin_no", "0L AS hits"
        )
        counts_df = summarise(
            binned_df.union(all_bins_df),
            ["position", "bin_no"],
            n="sum(hits)",
            keep_null_keys=True,
        )
        return (
            self._with_statistics(counts_df)
            .filter("n_values > 0")
            .selectExpr(
                "measure",
                "bin_no",
                f"{low} + bin_no * {span} / {bins} AS bin_low",
                f"{low} + (bin_no + 1) * {span} / {bins} AS bin_high",
                "n AS n_values",
            )
        )

    def densities(self, num_points: int = DENSITY_POINTS) -> DataFrame:
        """Compute Gaussian kernel density estimates with Scott's bandwidth on a uniform grid over each column's range.

        Values are first binned into narrow cells, and each cell contributes to the grid points within
        the kernel radius. Columns with fewer than two distinct values produce no rows.
        """
        require_positive("points - 1", num_points - 1)
        is_non_constant = "min_value < max_value"
        bandwidth = "(std_value * pow(n_values, -0.2D))"
        grid_spacing = f"((max_value - min_value) / {num_points - 1})"
        x = f"IF(point_no = {num_points - 1}, max_value, min_value + point_no * {grid_spacing})"
        cell = (
            f"floor((value - min_value) / {bandwidth} * {_CELLS_PER_BANDWIDTH}) AS cell"
        )
        binned_df = (
            self._values()
            .filter(is_non_constant)
            .selectExpr("position", cell, "value - min_value AS offset")
        )
        cells_df = summarise(
            binned_df,
            ["position", "cell"],
            n="count(*)",
            offset="avg(offset)",
            keep_null_keys=True,
        )
        radius = f"{_KERNEL_RADIUS} * {bandwidth}"
        first_point = f"int(greatest(floor((offset - {radius}) / {grid_spacing}), 0))"
        last_point = (
            f"int(least(ceil((offset + {radius}) / {grid_spacing}), {num_points - 1}))"
        )
        kernel = normal_density_sql(f"point_no * {grid_spacing}", "offset", bandwidth)
        contributions_df = (
            self._with_statistics(cells_df)
            .selectExpr(
                "*", f"explode(sequence({first_point}, {last_point})) AS point_no"
            )
            .selectExpr("position", "point_no", f"n / n_values * {kernel} AS share")
            .union(self._grid(num_points).selectExpr("position", "step", "0D"))
        )
        density_df = summarise(
            contributions_df,
            ["position", "point_no"],
            density="sum(share)",
            keep_null_keys=True,
        )
        return (
            self._with_statistics(density_df)
            .filter(is_non_constant)
            .selectExpr(
                "measure",
                "point_no",
                f"{x} AS x",
                f"{bandwidth} AS bandwidth",
                "density",
            )
        )

    def _values(self) -> DataFrame:
        stacked_df = stack_columns(self.df, [row.measure for row in self._statistics])
        return self._with_statistics(stacked_df.filter("value IS NOT NULL"))

    def _grid(self, num_steps: int) -> DataFrame:
        """Generate every (position, step) pair so that empty bins and grid points appear in the output."""
        range_df = self.df.sparkSession.range(
            len(self._statistics) * num_steps, numPartitions=1
        )
        return range_df.selectExpr(
            f"int(id DIV {num_steps}) AS position",
            f"int(pmod(id, {num_steps})) AS step",
        )

    def _with_statistics(self, df: DataFrame) -> DataFrame:
        """Add the summary statistics of the source column identified by each row's ``position``."""
        columns = []
        for name in ("measure", "n_values", "std_value", "min_value", "max_value"):
            to_literal = text if name == "measure" else number
            cases = (
                f"WHEN {position} THEN {to_literal(row[name])}"
                for position, row in enumerate(self._statistics)
            )
            columns.append(f"CASE position {' '.join(cases)} END AS {name}")
        return df.selectExpr("*", *columns)


def normal_density_sql(x: str, mean: str, stddev: str) -> str:
    """Return SQL for the normal density at ``x``."""
    return f"(exp(-0.5D * pow(({x} - {mean}) / {stddev}, 2)) / ({stddev} * sqrt(2 * pi())))"


def histogram_with_normal_fit(df: DataFrame, column: str, width: float) -> DataFrame:
    """Return non-empty bins centred on multiples of ``width``, with the percentage expected under a normal fit.

    Each bin includes its lower edge and excludes its upper edge.
    """
    require_positive("width", width)
    stats = basic_statistics(df, [column]).first()
    value = quoted(column)
    bin_width = number(float(width))
    half_width = number(width / 2)
    # Rounding the quotient can put a value in the wrong bin, so compare it with the bin edges directly.
    correction = f"(int({value} >= nearest + {half_width}) - int({value} < nearest - {half_width})) * {bin_width}"
    binned_df = (
        with_finite_values(df, [column])
        .selectExpr(value, f"rint({value} / {bin_width}) * {bin_width} AS nearest")
        .filter(f"{value} IS NOT NULL")
        .groupBy(F.expr(f"nearest + {correction} AS bin_mid"))
        .count()
    )
    density = normal_density_sql(
        "bin_mid", number(stats.mean_value), number(stats.std_value or None)
    )
    return binned_df.selectExpr(
        "bin_mid",
        "count AS n_values",
        f"100D * count / {number(stats.n_values)} AS share_pct",
        f"{number(stats.mean_value)} AS fit_mean",
        f"{number(stats.std_value)} AS fit_std",
        f"100 * {bin_width} * {density} AS normal_pct",
    )
