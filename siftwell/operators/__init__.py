"""Table operators that take DataFrames and return either DataFrames or lightweight fitted transformers."""
