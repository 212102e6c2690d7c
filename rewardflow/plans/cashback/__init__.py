"""Cashback: screen, route, price, book and reverse capped, tiered cashback over an append-only ledger.

A request is quoted (priced, nothing written), posted (a ledger row is appended) or reversed
(negative rows against the stored original). Prices depend on the client's newest loyalty
snapshot, small rule dictionaries and the cashback already used this month, today and over the
client's lifetime.
"""
