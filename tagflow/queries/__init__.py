"""Named queries: functions of a session and a folder of input tables that return a DataFrame.

A query never changes its inputs. One that stores tables does so in a fresh place in the shared
checkpoint folder. Where plain SQL can state a result, a DuckDB statement stands beside the query,
in the most literal form, and the tests compare the two.
"""
