"""Pipelines that span multiple layers: the silver build, backfills and the full daily run."""
