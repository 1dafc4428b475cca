'\A[+-]?[0-9]+\z'
