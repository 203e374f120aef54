"""Purchasing-power analysis on Spark: wages, food prices and GDP.

Large tables of wage statistics and weekly food prices are reduced to annual
series, aligned with each other and with country indicators, and turned into
reports: which industries' wages rise or fall, how much of a staple the mean
wage buys, which foods grow dearer slowest, when prices outpace wages, and
how all of it moves with GDP.
"""

__version__ = "0.1.0"
