"""Writers: materialised tables below the shared folder and the versioned read model."""
