"""DataFrame -> DataFrame building blocks of the demand pipeline."""
