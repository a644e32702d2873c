"""Operators that prepare text corpora for training language models.

Each module holds one operator, usable on any table with the columns it names.
``jobs`` applies them to whole tables. Nothing else in the library imports this
package.
"""
