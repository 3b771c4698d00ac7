"""DataFrame transformations and model training.

``corpus.to_labelled_reviews`` converts any DataFrame of text and ratings to one with ``review_body``
and ``label`` columns. The other operators expect those columns and pass any others through.
"""
