"""Generic DataFrame operators that Spark lacks, independent of the trip and arrest datasets."""
