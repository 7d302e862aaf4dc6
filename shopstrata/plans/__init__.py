"""Pipelines that orchestrate the layers from source to reports."""
