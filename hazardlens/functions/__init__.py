"""Column expressions shared by the hazardlens jobs."""

from hazardlens.functions.rounding import pct, pct_int, round_mean_int
