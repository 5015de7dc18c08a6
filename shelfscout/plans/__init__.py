"""Listing models and analyses, implemented as DataFrame transformations."""
