"""The archive's business logic: DataFrame transformations that publish no output."""
