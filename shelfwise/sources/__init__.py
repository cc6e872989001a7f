"""Readers of warehouse tables and the deterministic table generators."""
