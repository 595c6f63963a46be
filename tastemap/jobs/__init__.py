"""End-to-end jobs that read from input paths and write to output paths.

A job writes only to named subdirectories of its output directory. Rerunning a batch job overwrites
them, while streaming and merge jobs resume where they stopped. Each job returns its main result
and deletes all other intermediate tables when it finishes.
"""
