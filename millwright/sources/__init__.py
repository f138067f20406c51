"""Readers and writers for input tables, directory trees, workbooks, evidence, snapshots and the warehouse."""
