"""Column-level building blocks. Everything here returns Spark ``Column`` expressions
(JVM-side, inside whole-stage codegen), except the two user-function helpers in
``quarry.functions.udf``."""
