"""Render a drift report as a self-contained HTML page without JavaScript."""

from collections.abc import Sequence
from html import escape

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, lit

from shelfpulse.operators.ordered import group_sum, with_running_aggregates, sum_before

MAX_BARS = 60

_SIDES = ("baseline", "current")
_RESULT_COLUMNS = (
    "column_name method score threshold drifted baseline_rows current_rows".split()
)
_STYLE = """
body { font: 14px system-ui, sans-serif; color: #222; max-width: 60em; margin: 2em auto }
table { border-collapse: collapse }
th, td { padding: 2px 10px; text-align: right; font-variant-numeric: tabular-nums }
td.plot { width: 30em; border-left: 1px solid #bbb }
.baseline, .current { height: 6px; margin: 2px 0; border-radius: 0 3px 3px 0 }
.baseline { background: #0072b2 }
.current { background: #d55e00 }
th div { display: inline-block; width: 1.5em }
"""


def render_page(tests_df: DataFrame, distributions_df: DataFrame) -> str:
    """Render the drift status, per-column test results, and baseline vs. current histograms.

    Adjacent bins are merged when a column has more than ``MAX_BARS`` bins.
    """
    results = sorted(tests_df.collect())
    bars = sorted(_aggregate_bars(distributions_df).collect())
    drifted_count = sum(row.drifted for row in results)
    drift_status = (
        "has drifted"
        if any(row.dataset_drift for row in results)
        else "has not drifted"
    )
    header = "".join(f"<th>{name.replace('_', ' ')}</th>" for name in _RESULT_COLUMNS)
    lines = [
        f'<!doctype html><html lang="en"><meta charset="utf-8"><style>{_STYLE}</style>',
        "<title>Drift report</title><h1>Drift report</h1>",
        f"<p>The data set <b>{drift_status}</b>: {drifted_count} of {len(results)} columns show drift.</p>",
        f"<table><tr>{header}</tr>",
        *(
            f"<tr>{_render_cells([row[name] for name in _RESULT_COLUMNS])}</tr>"
            for row in results
        ),
        "</table>",
    ]
    for result in results:
        lines += _render_histogram(
            result, [bar for bar in bars if bar.column_name == result.column_name]
        )
    return "\n".join([*lines, "</html>"])


def _aggregate_bars(distributions_df: DataFrame) -> DataFrame:
    aggregates = {"earlier": sum_before(lit(1)), "bins": group_sum(lit(1))}
    ranked_df = with_running_aggregates(
        distributions_df, ["column_name"], ["bin_start"], aggregates
    )
    bar_index = floor(col("earlier") / ceil(col("bins") / MAX_BARS)).alias("bar")
    return ranked_df.groupBy("column_name", bar_index).agg(
        F.min("bin_start").alias("first"),
        F.max("bin_start").alias("last"),
        *(F.sum(f"{side}_share").alias(side) for side in _SIDES),
    )


def _render_histogram(result: Row, bars: Sequence[Row]) -> list[str]:
    max_share = max(bar[side] for bar in bars for side in _SIDES)
    legend = "".join(f'<th><div class="{side}"></div> {side}</th>' for side in _SIDES)
    lines = [f"<h2>{escape(result.column_name)}</h2>"]
    lines.append(f"<table><tr><th>value</th><th></th>{legend}</tr>")
    for bar in bars:
        label = " to ".join(f"{value:,.0f}" for value in sorted({bar.first, bar.last}))
        bar_divs = (
            f'<div class="{s}" style="width:{bar[s] / max_share:.1%}"></div>'
            for s in _SIDES
        )
        share_cells = _render_cells([f"{bar[side]:.2%}" for side in _SIDES])
        lines.append(
            f'<tr>{_render_cells([label])}<td class="plot">{"".join(bar_divs)}</td>{share_cells}</tr>'
        )
    return [*lines, "</table>"]


def _render_cells(values: Sequence) -> str:
    formatted = (
        f"{value:.4g}" if isinstance(value, float) else str(value) for value in values
    )
    return "".join(f"<td>{escape(text)}</td>" for text in formatted)
