"""Models that predict next-day price direction.

``walk_forward`` and ``studies`` train many small models, one per ticker and fold, inside Spark
tasks. ``pooled`` trains a few large models distributed across the cluster.
"""
