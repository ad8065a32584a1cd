"""Distributed building blocks: size-checked broadcast, null-safe lookups,
global numbering and rank/prefix-sum forms that avoid single-task windows."""
