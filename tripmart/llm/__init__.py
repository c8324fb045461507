"""Preparing text corpora for language-model training, as Spark jobs.

One module per operator; ``queries`` applies them to named tables. Every
operator selects the columns it needs, so further columns of its input, under
any name, do no harm.
"""
