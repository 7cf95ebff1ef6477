"""Batch jobs that write to a folder. Each can safely be interrupted at any point and rerun."""
