"""Entity resolution jobs that link related customer ids."""
