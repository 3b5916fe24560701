"""Domain-free DataFrame operators: latest-row selection, ranking, nested reshaping,
frequencies, trees and graph reachability."""
