"""Scaling of audio features for the audio marts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eight features the marts report, in mart column order.
AUDIO_8 = ["acousticness", "danceability", "energy", "liveness", "loudness",
           "speechiness", "tempo", "valence"]


def scaled(name: str, prefix: str | None = None) -> Column:
    """A feature as reported: loudness / -8, tempo / 130, others as landed.

    Adding 0.0 turns a negative zero into zero.
    """
    c = F.col(f"{prefix}.{name}" if prefix else name)
    if name == "loudness":
        c = c / F.lit(-8.0) + F.lit(0.0)
    elif name == "tempo":
        c = c / F.lit(130.0) + F.lit(0.0)
    return c.alias(name)


def scaled_audio(prefix: str | None = None) -> list[Column]:
    return [scaled(n, prefix) for n in AUDIO_8]
