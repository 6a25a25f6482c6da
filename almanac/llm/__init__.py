"""Operations that turn a raw text corpus into training data for language models.

Each module holds one operation as DataFrame or Column functions with parameters;
``jobs`` applies them to a folder of tables.  Nothing outside this package imports it.
"""
