"""Models beyond the nearest-centroid classifier, and unsupervised analysis of authors.

Training aggregates the data into integer sums in a few passes. These sums do not depend on
partitioning, so a rerun produces an identical model.
"""
