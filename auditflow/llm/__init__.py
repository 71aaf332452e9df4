"""Operators that turn crawled pages and documents into training data.

Each module holds one operator as functions on DataFrames; ``queries`` applies
them to the stored tables.  Nothing else in the library depends on this
package.
"""
