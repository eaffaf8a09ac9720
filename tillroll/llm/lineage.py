"""Cutting a plan at a reliable checkpoint in shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.session import checkpoint_root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df``, computed once and written to the session's checkpoint folder."""
    context = df.sparkSession.sparkContext
    root = checkpoint_root(df.sparkSession)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return df.checkpoint()
