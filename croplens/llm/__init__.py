"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents (pages, conversations);
``on_tables`` applies them to stored tables.  Nothing else in the library imports
this package.
"""
