"""DataFrame -> DataFrame operators over the stored matrix."""
