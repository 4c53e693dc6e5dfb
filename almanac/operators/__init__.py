"""Reusable DataFrame plans: pairing, ordered offsets, extremes, histograms,
substring joins, seasonal fits and clustering."""
