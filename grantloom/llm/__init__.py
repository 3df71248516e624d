"""Operations on text corpora that prepare training data for language models.

Every operator takes DataFrames and returns DataFrames; models are trained on
the data given.  Texts are read whole, a null text counts as empty, and each
module's docstring states what odd rows give.
"""
