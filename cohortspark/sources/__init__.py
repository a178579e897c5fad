"""Readers and writers for warehouse tables, incoming sample sheets and transactional table stores."""
