"""End-to-end jobs that read a data folder and run the operators."""
