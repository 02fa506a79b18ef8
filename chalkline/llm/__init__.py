"""Text preprocessing for language model training: filtering, deduplication, scoring and packing.

Operators take a DataFrame with an integer `doc_id` and a `text` column, and follow these rules:

- Null text is treated as empty. Text is never truncated, and empty input produces empty output.
- Each input row gets its own result, so duplicate rows produce duplicate results.
- Where document order matters, a null `doc_id` sorts last and rows with the same id are
  treated as ties.
- Extra columns never affect processing. When an operator passes them through, its output columns
  overwrite any input columns of the same name.

Nothing else in the library depends on this package.
"""

from chalkline.operators.tasks import register_module_by_value

register_module_by_value(__name__)
