"""Text corpus preprocessing for language model training.

Row-wise operators append their columns to the input: other columns and duplicate rows are
preserved, and an input column with the same name as an output column is overwritten. All other
operators read only the specified columns and return a new DataFrame with its own schema.
"""

from filingworks.shipping import register_pickle_by_value

register_pickle_by_value(__name__)
