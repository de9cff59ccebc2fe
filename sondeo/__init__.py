"""sondeo: ready-made business analyses as lazy Spark DataFrame operators.

Messy uploads, workbook grids and typed tables go in; rankings, trends,
period-change drivers, anomalies, correlations, histograms, word counts,
risk scores, profiles and question tags come out.  Every operator is a
DataFrame -> DataFrame function built from native Spark expressions.
"""

__version__ = "0.1.0"
