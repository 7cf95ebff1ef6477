"""Operators that transform DataFrames or fit models on them.

Ratings have the columns ``user_id``, ``item_id`` and ``rating``; a catalogue has one row per
``item_id`` with ``title`` and ``genres``. Operators that fit or evaluate a model expect valid
ratings, as returned by ``ratings.filter_usable`` and by every split.
"""
