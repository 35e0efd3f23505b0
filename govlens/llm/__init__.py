"""Operators that turn a web corpus into training data for language models.

Each module holds one operator with its own general interface, and a query
function of ``(spark, tables_dir)`` that applies it to a whole table. The
package needs nothing but the tables it is given; no other part of the library
imports it.
"""
