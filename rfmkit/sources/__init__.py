"""Readers and writers for every data set the jobs touch."""
