from postflow.operators import graph


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(5, i) for i in range(100, 120)] + [(7, 7), (101, 5)]
    found = {r.node: r.component for r in graph.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(11, 41)} | {i: 5 for i in range(100, 120)}
