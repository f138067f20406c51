"""Prepare a text corpus for language model training: filtering, deduplication, mixing, packing and file formats.

The rest of the library does not depend on this package.
"""
