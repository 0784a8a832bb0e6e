"""Operators that turn web pages, documents and conversations into training data for language models.

All operators follow the same conventions. Null text is treated as an empty string. Operators that annotate a table
preserve all input rows, including duplicates, and all columns; a result column overwrites an input of the same name.
"""

from claimloom.shipping import pickle_module_by_value

pickle_module_by_value(__name__)
