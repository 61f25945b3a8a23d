"""Batch jobs and reports, organized by subject area.

Each package contains DataFrame transformations and a ``queries`` module that runs them on a
directory of tables. An accompanying ``.sql`` file has the equivalent DuckDB SQL; see ``plans.sql``.
"""
