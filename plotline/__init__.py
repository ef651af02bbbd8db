"""Cleaning, linking and analysis of property records on Spark.

Subpackages:
    functions  column expressions (text cleaning, parsing, distances)
    sources    readers, writers and the versioned table store
    operators  DataFrame transformations (cleaning, linking, spatial, merge,
               geocoding, checks, report)
    plans      end-to-end refresh jobs
    streaming  continuous merge of arriving import files
"""
