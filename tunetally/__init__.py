"""Tunetally: ingestion, daily KPIs and analytics for music-listening events on Spark."""

from tunetally.dataset import Dataset
from tunetally.operators.enrichment import enrich
from tunetally.operators.kpis import genre_stats, top_songs_per_genre

__all__ = ["Dataset", "enrich"]
