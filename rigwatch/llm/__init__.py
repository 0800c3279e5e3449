"""Operators that prepare text, vectors and web pages as training data for language models.

Every operator takes DataFrames and returns DataFrames. It reads only the
columns it names, so other columns may carry any name, and it says in its
docstring what nulls, empty texts, ties and repeated rows give.
``queries`` applies each operator to whole stored tables.
"""
