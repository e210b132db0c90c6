"""Preparing text, chat and embedding corpora for language-model training.

Each module holds one operator as DataFrame -> DataFrame functions; ``queries``
applies them to the stored tables. Nothing else in the library imports this
package.
"""
