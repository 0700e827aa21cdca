"""Reusable DataFrame operators: code matching, nearest sites, ranking, graphs, clustering."""
