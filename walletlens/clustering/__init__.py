"""Distributed K-Means, Gaussian mixtures, DBSCAN and nearest neighbours over wallet vectors.

Spark partitions and shuffles the points; within each task, NumPy processes batches of bounded size.
"""
